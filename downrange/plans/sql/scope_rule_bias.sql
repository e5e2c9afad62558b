WITH providers AS (
    SELECT (year(net) // 10 * 10)::INT AS decade, provider_id,
        count(*) FILTER ({{in_market}}) AS by_vehicle,
        count(*) FILTER (orbit_name NOT IN ('Suborbital', 'Unknown')) AS by_orbit
    FROM {{silver_launches}} WHERE net IS NOT NULL AND is_outcome_known GROUP BY 1, 2
)
SELECT *,
    by_vehicle / nullif(sum(by_vehicle) OVER (PARTITION BY decade), 0) AS vehicle_share,
    by_orbit / nullif(sum(by_orbit) OVER (PARTITION BY decade), 0) AS orbit_share
FROM providers WHERE by_vehicle > 0 OR by_orbit > 0
