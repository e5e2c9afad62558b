SELECT launch_year, provider_id, count(*) AS successes, count(mass) AS with_mass,
    with_mass / successes AS coverage, sum(mass) AS mass_kg,
    mass_kg / nullif(sum(mass_kg) OVER (PARTITION BY launch_year), 0) AS mass_share
FROM {{detailed_flights}} WHERE succeeded GROUP BY launch_year, provider_id
