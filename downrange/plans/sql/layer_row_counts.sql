WITH layers (layer, total_rows, keyed_rows, distinct_keys) AS (
    SELECT 'archive', count(*), count(launch_id), count(DISTINCT launch_id)
    FROM {{archived_records}}
    UNION ALL
    SELECT 'staging', count(*), count(launch_id), count(DISTINCT launch_id) FROM staged_launches
    UNION ALL
    SELECT 'bronze', count(*), count(launch_id), count(DISTINCT launch_id) FROM bronze_launches
)
SELECT layer, total_rows, total_rows - keyed_rows AS null_keys, distinct_keys,
    keyed_rows - distinct_keys AS surplus_rows, null_keys = 0 AND surplus_rows = 0 AS key_is_unique
FROM layers
