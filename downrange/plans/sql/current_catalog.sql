SELECT *, id::VARCHAR AS config_id,
    trim(regexp_replace(lower(name), '[-_ ]+', ' ', 'g'), ' ') AS normalized_name
FROM vehicle_configs
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_no DESC) = 1
