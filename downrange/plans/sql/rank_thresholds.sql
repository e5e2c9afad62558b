WITH providers AS {{provider_years}}
SELECT launch_year, provider_id,
    dense_rank() OVER (PARTITION BY launch_year ORDER BY flights DESC) AS place,
    flights, successes / flights AS success_rate, flights / market_flights AS share,
    max(flights) OVER (PARTITION BY launch_year) AS leader_flights
FROM providers
WHERE provider_id IS NOT NULL AND launch_year < (SELECT max(launch_year) FROM providers)
QUALIFY place IN (2, 3)
