SELECT arrival_no, id, name, if(leo_capacity IS NULL, 'null', 'zero') AS gap,
    apogee, total_launch_count
FROM vehicle_configs WHERE leo_capacity IS NULL OR leo_capacity = 0
