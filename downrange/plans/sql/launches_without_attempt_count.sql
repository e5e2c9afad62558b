SELECT launch_id, name, orbit_name FROM {{newest_records}}
WHERE (record ->> '$.orbital_launch_attempt_count') IS NULL
