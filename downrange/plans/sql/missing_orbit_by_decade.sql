SELECT (year(net) // 10 * 10)::INT AS decade, count(*) AS launches,
    count(*) FILTER (mission_id IS NULL AND mission_name IS NULL) AS no_mission,
    count(*) FILTER (orbit_name IS NULL) AS no_orbit,
    count(*) FILTER (orbit_name = 'Unknown') AS unknown_orbit,
    no_orbit / launches AS missing_rate
FROM {{silver_launches}} GROUP BY 1
