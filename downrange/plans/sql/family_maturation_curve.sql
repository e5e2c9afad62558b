SELECT family_id, row_number() OVER so_far AS family_flight_no, launch_id, config_id,
    avg(succeeded::INT) OVER so_far AS family_success_rate,
    flight_no AS vehicle_flight_no, successes_so_far / flight_no AS vehicle_success_rate
FROM {{flights}} JOIN {{config_family_bridge}} USING (config_id)
WINDOW so_far AS (PARTITION BY family_id ORDER BY net, launch_id)
