WITH counts AS (
    SELECT config_id, count(*) AS n FROM {{silver_launches}}
    WHERE config_id IS NOT NULL AND is_outcome_known GROUP BY config_id
)
SELECT config_id, total_launch_count AS claimed, coalesce(n, 0) AS loaded,
    loaded - claimed AS difference,
    CASE
        WHEN id IS NULL THEN 'not_in_catalog'
        WHEN claimed IS NULL THEN 'no_claim'
        WHEN loaded < claimed THEN 'fewer_loaded'
        WHEN loaded > claimed THEN 'more_loaded'
        ELSE 'equal'
    END AS finding
FROM {{current_catalog}} FULL JOIN counts USING (config_id)
