SELECT launch_id, config_id, vehicle_class, {{in_market}} AS in_scope,
    CASE
        WHEN vehicle_class IS NULL OR vehicle_class NOT IN {{accepted_classes}} THEN 'unclassified'
        WHEN vehicle_class <> 'orbital' THEN vehicle_class
        WHEN orbit_name = 'Suborbital' THEN 'suborbital_override'
        ELSE 'orbital'
    END AS scope_reason
FROM {{silver_launches}} LEFT JOIN vehicle_classes USING (config_id)
