SELECT if(vehicle_class IN {{accepted_classes}}, vehicle_class, 'unclassified') AS vehicle_class,
    count(DISTINCT config_id) AS configs, count(*) AS launches,
    count(DISTINCT config_id) FILTER (leo_capacity IS NULL) AS capacity_null,
    count(DISTINCT config_id) FILTER (leo_capacity = 0) AS capacity_zero,
    count(DISTINCT config_id) FILTER (leo_capacity > 0) AS capacity_positive
FROM {{silver_launches}} LEFT JOIN vehicle_classes USING (config_id)
GROUP BY 1
