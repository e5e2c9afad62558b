SELECT count(*) AS fetched,
    count(*) FILTER (leo_capacity IS NULL) AS capacity_null,
    count(*) FILTER (leo_capacity = 0) AS capacity_zero,
    count(*) FILTER (leo_capacity > 0) AS capacity_positive,
    count(*) FILTER (apogee > 0) AS apogee_positive,
    count(*) FILTER (is_placeholder) AS placeholders
FROM vehicle_configs
