SELECT counts.config_id::VARCHAR AS config_id, config_name, launch_count,
    leo_capacity, apogee, is_placeholder, '' AS vehicle_class, '' AS notes
FROM {{staged_config_counts}} AS counts
LEFT JOIN {{current_catalog}} AS vehicles ON vehicles.id = counts.config_id
