SELECT group_id AS lineage_id, row_number() OVER so_far AS lineage_flight_no, launch_id, config_id,
    avg(succeeded::INT) OVER so_far AS lineage_success_rate,
    flight_no AS vehicle_flight_no, successes_so_far / flight_no AS vehicle_success_rate
FROM {{flights}} JOIN {{vehicle_lineage_groups}} ON id::VARCHAR = config_id
WINDOW so_far AS (PARTITION BY group_id ORDER BY net, launch_id)
