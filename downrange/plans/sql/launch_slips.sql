WITH text_rows AS {{stream_page_ingest}},
last_versions AS (
    SELECT *, first(outcome) OVER versions AS first_outcome, first(net) OVER versions AS first_net
    FROM {{typed_rows}}
    WHERE launch_id IS NOT NULL AND net IS NOT NULL AND last_updated IS NOT NULL
    WINDOW versions AS (PARTITION BY launch_id ORDER BY last_updated, source_file, net, pos)
    QUALIFY lead(pos) OVER versions IS NULL
)
SELECT launch_id, provider_id, net::DATE - first_net::DATE AS slip
FROM last_versions WHERE first_outcome = 'pending' AND is_outcome_known AND {{in_market}}
