WITH decided AS (
    SELECT config_id, vehicle_class AS new_class, sheet_file
    FROM {{load_review_sheets}} JOIN review_sheets USING (sheet_file)
    QUALIFY row_number() OVER (
        PARTITION BY config_id ORDER BY returned_at DESC, sheet_file DESC, vehicle_class
    ) = 1
),
eligible AS (
    SELECT config_id, count(*) AS n FROM {{silver_launches}}
    WHERE orbit_name IS DISTINCT FROM 'Suborbital' GROUP BY config_id
)
SELECT decided.config_id, vehicle_class AS old_class, new_class, sheet_file,
    if(vehicle_classes.config_id IS NULL, 'insert', 'update') AS action,
    coalesce(CASE WHEN new_class = 'orbital' THEN n WHEN old_class = 'orbital' THEN -n END, 0)
        AS market_change
FROM decided
LEFT JOIN vehicle_classes USING (config_id)
LEFT JOIN eligible USING (config_id)
WHERE new_class IS DISTINCT FROM vehicle_class
