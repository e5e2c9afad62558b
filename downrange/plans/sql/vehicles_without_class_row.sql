-- The staged vehicles that must raise an alert, with their catalog facts.
SELECT config_id, id IS NOT NULL AS in_catalog, name AS catalog_name, leo_capacity
FROM (
    SELECT config_id FROM {{staged_text}} WHERE config_id IS NOT NULL
    EXCEPT SELECT config_id FROM vehicle_classes
)
LEFT JOIN {{current_catalog}} USING (config_id)
