-- Every row of silver and gold as built from `bronze_launches`, as JSON under its table and key.
SELECT 'silver' AS table_name, launch_id AS row_key, to_json(t)::VARCHAR AS content
FROM {{silver_launches}} AS t
UNION ALL SELECT 'fact', launch_id, to_json(t)::VARCHAR FROM {{gold_star_schema}} AS t
UNION ALL SELECT 'vehicle', config_id, to_json(t)::VARCHAR FROM {{gold_vehicle_dimension}} AS t
UNION ALL SELECT dimension, id::VARCHAR, to_json(t)::VARCHAR FROM {{gold_named_dimensions}} AS t
UNION ALL SELECT 'date', launch_date::VARCHAR, '' FROM {{gold_date_dimension}}
