WITH text_rows AS {{pooled_rows}},
versions AS (
    SELECT launch_id, last_updated, net, status_id FROM {{typed_rows}}
    WHERE launch_id IS NOT NULL AND last_updated IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY launch_id, last_updated
        ORDER BY source_file, net NULLS FIRST, status_id NULLS FIRST
    ) = 1
),
starts AS (
    SELECT * FROM versions
    WINDOW timeline AS (PARTITION BY launch_id ORDER BY last_updated)
    QUALIFY row_number() OVER timeline = 1
        OR net IS DISTINCT FROM lag(net) OVER timeline
        OR status_id IS DISTINCT FROM lag(status_id) OVER timeline
)
SELECT launch_id, row_number() OVER periods AS period_no, net, status_id,
    lag(status_id) OVER periods AS previous_status_id,
    last_updated AS valid_from, lead(last_updated) OVER periods AS valid_to
FROM starts
WINDOW periods AS (PARTITION BY launch_id ORDER BY last_updated)
