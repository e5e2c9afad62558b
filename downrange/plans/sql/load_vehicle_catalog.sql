SELECT * EXCLUDE (arrival_no, families, description, config_id, normalized_name)
FROM {{current_catalog}}
