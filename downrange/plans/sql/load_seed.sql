-- CSV does not tell an empty text from a null.
SELECT * REPLACE (
    nullif(config_name, '') AS config_name,
    nullif(vehicle_class, '') AS vehicle_class,
    nullif(notes, '') AS notes
)
FROM vehicle_classes
