SELECT config_id::VARCHAR AS config_id, count(*) OVER () AS vehicles_affected
FROM (
    SELECT config_id FROM staged_launches
    INTERSECT
    SELECT id FROM vehicle_configs WHERE leo_capacity IS NULL
)
