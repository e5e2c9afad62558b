SELECT launches.config_id, if(vehicle_classes.config_id IS NULL, 'no_row', 'bad_class') AS reason,
    min(launches.config_name) AS config_name, count(*) AS launches,
    min(net) AS first_net, max(net) AS last_net
FROM {{silver_launches}} AS launches LEFT JOIN vehicle_classes USING (config_id)
WHERE launches.config_id IS NOT NULL AND coalesce(vehicle_class, '') NOT IN {{accepted_classes}}
GROUP BY ALL
