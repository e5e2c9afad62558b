SELECT
    coalesce(nullif(concat_ws(',',
        if(grouping(decade) = 0, 'decade', NULL),
        if(grouping(provider_id) = 0, 'provider_id', NULL),
        if(grouping(orbit_name) = 0, 'orbit_name', NULL)
    ), ''), 'all') AS grouped_by,
    decade, provider_id, orbit_name, count(*) AS flights,
    count(*) FILTER (succeeded) AS successes,
    count(*) FILTER (outcome = 'partial_failure') AS partial_failures,
    count(DISTINCT config_id) AS vehicles, avg(succeeded::INT) AS success_rate,
    count(*) FILTER (reused) AS reused_flights, sum(mass) FILTER (succeeded) AS mass_kg
FROM {{detailed_flights}}
GROUP BY CUBE (decade, provider_id, orbit_name)
HAVING count(*) > 0
