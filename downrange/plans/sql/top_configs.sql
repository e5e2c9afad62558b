SELECT row_number() OVER (ORDER BY launch_count DESC, config_id, config_name) AS place, *
FROM {{staged_config_counts}}
QUALIFY place <= 15
