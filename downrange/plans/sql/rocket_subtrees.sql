-- Any JSON text of the same value is right; this one has its keys sorted and no white space.
SELECT source_file, pos, launch_id, record ->> '$.rocket.id' AS rocket_id, config_id,
    nullif(json_normalize(record -> '$.rocket')::VARCHAR, 'null') AS rocket_json
FROM {{archived_records}}
