WITH history AS (
    SELECT config_id, min(config_name) AS config_name,
        min(net) FILTER (is_outcome_known) AS first_launch,
        max(net) FILTER (is_outcome_known) AS last_launch
    FROM {{silver_launches}} WHERE config_id IS NOT NULL GROUP BY config_id
),
vehicles AS (
    SELECT config_id, id IS NOT NULL AS in_catalog, coalesce(name, config_name) AS name,
        leo_capacity, reusable, first_launch, last_launch
    FROM {{current_catalog}} FULL JOIN history USING (config_id)
)
SELECT config_id, in_catalog, name,
    trim(regexp_replace(lower(name), '[-_ ]+', ' ', 'g'), ' ') AS normalized_name,
    vehicles.leo_capacity, reusable, vehicle_class, first_launch, last_launch
FROM vehicles LEFT JOIN vehicle_classes USING (config_id)
