SELECT launch_year, provider_id, count(*) AS flights, count(reused) AS known_flights,
    count(*) FILTER (reused) AS reused_flights, avg(reused::INT) AS reuse_rate,
    count(reused) / count(*) AS coverage
FROM {{detailed_flights}} GROUP BY launch_year, provider_id
