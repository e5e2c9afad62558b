SELECT config_id, config_name, count(*) AS launch_count
FROM staged_launches
WHERE config_id IS NOT NULL AND config_name IS NOT NULL
GROUP BY ALL
