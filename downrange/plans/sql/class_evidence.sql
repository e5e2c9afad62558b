SELECT config_id, vehicle_class,
    count(*) FILTER (orbit_name NOT IN ('Suborbital', 'Unknown')) AS orbital_launches,
    count(*) FILTER (orbit_name = 'Suborbital') AS suborbital_launches,
    count(*) FILTER (coalesce(orbit_name, 'Unknown') = 'Unknown') AS unrecorded_launches,
    if(orbital_launches > 0 AND suborbital_launches > 0, 'mixed', 'contradicted') AS finding
FROM {{silver_launches}} JOIN vehicle_classes USING (config_id)
GROUP BY config_id, vehicle_class
HAVING vehicle_class = 'orbital' AND suborbital_launches > 0
    OR vehicle_class = 'suborbital' AND orbital_launches > 0
