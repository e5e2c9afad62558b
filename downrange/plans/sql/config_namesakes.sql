SELECT normalized_name, id, name, id_count, ids[1] AS first_id
FROM {{current_catalog}} JOIN {{duplicate_config_names}} USING (normalized_name)
