WITH candidate_rows AS {{pooled_rows}},
text_rows AS (
    SELECT * FROM {{ranked_rows}}
    JOIN (SELECT DISTINCT ingest_date AS as_of FROM staged_launches) ON ingest_date <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, launch_id ORDER BY newness) = 1
)
SELECT as_of, provider_id, count(*) AS launches,
    count(*) FILTER (is_outcome_known) AS flown,
    count(*) FILTER (outcome = 'success') AS successes,
    count(*) FILTER (outcome = 'pending') AS pending
FROM {{typed_rows}} WHERE {{in_market}} GROUP BY as_of, provider_id
