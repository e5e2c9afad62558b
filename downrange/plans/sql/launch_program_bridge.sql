SELECT launch_id, entry.id AS program_id, min(entry.name) AS program_name,
    count(*) OVER (PARTITION BY launch_id) AS program_count
FROM (SELECT launch_id, unnest(program) AS entry FROM launch_details)
WHERE entry.id IS NOT NULL AND launch_id IN (SELECT launch_id FROM bronze_launches)
GROUP BY launch_id, program_id
