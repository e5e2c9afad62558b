WITH candidate_rows AS {{staged_text}}
SELECT provider_id::BIGINT AS provider_id, count(*) AS launches,
    count(*) FILTER (status_id IN ('3', '9')) AS successes,
    count(*) FILTER (status_id = '7') AS partial_failures,
    count(*) FILTER (status_id = '4') AS failures,
    count(*) FILTER (status_id IN ('1', '2', '5', '6', '8')) AS pending
FROM {{newest_rows}} WHERE {{in_market}} GROUP BY 1
