WITH offered AS (
    SELECT launch_id, count(*) AS staged_rows, max(last_updated) AS offered_version
    FROM staged_launches WHERE launch_id IS NOT NULL GROUP BY launch_id
)
SELECT launch_id, staged_rows, count(source_file) AS stored_rows, offered_version,
    max(last_updated) AS stored_version,
    count(*) FILTER (last_updated < offered_version) AS rows_replaced,
    CASE
        WHEN stored_rows = 0 THEN 'insert'
        WHEN rows_replaced > 0 THEN 'update'
        WHEN offered_version IS NULL OR stored_version IS NULL THEN 'no_version'
        WHEN offered_version = stored_version THEN 'same'
        ELSE 'stale'
    END AS action
FROM offered LEFT JOIN bronze_launches USING (launch_id)
GROUP BY launch_id, staged_rows, offered_version
