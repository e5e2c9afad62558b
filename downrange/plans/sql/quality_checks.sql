WITH silver AS {{silver_launches}},
lookups AS {{load_lookups}},
rules (rule_name, rows_checked, violations) AS (
    SELECT 'launch_id_not_null', count(*), count(*) - count(launch_id) FROM bronze_launches
    UNION ALL SELECT 'launch_id_unique', count(*), count(launch_id) - count(DISTINCT launch_id)
        FROM bronze_launches
    UNION ALL SELECT 'casts_ok', count(*), count(*) FILTER (len(cast_errors) > 0) FROM silver
    UNION ALL SELECT 'net_not_null', count(*), count(*) - count(net) FROM silver
    UNION ALL SELECT 'config_id_not_null', count(*), count(*) - count(config_id) FROM silver
    UNION ALL SELECT 'provider_id_not_null', count(*), count(*) - count(provider_id) FROM silver
    UNION ALL SELECT 'status_in_lookup', count(*), count(status_id) FILTER (
        status_id NOT IN (SELECT id FROM lookups WHERE lookup_name = 'launch_statuses')
    ) FROM silver
    UNION ALL SELECT 'orbit_in_lookup', count(*), count(orbit_id) FILTER (
        orbit_id NOT IN (SELECT id FROM lookups WHERE lookup_name = 'orbits')
    ) FROM silver
    UNION ALL SELECT 'config_in_catalog', count(*), count(config_id) FILTER (
        config_id NOT IN (SELECT id::VARCHAR FROM vehicle_configs)
    ) FROM silver
    UNION ALL SELECT 'config_classified', count(*), count(config_id) FILTER (
        config_id NOT IN (SELECT config_id FROM vehicle_classes)
    ) FROM silver
    UNION ALL SELECT 'class_accepted', count(*),
        count(*) - count(*) FILTER (vehicle_class IN {{accepted_classes}}) FROM vehicle_classes
)
SELECT *, violations = 0 AS passed FROM rules
