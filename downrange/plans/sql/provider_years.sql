SELECT launch_year, provider_id, count(*) AS flights, count(*) FILTER (succeeded) AS successes,
    (sum(count(*)) OVER (PARTITION BY launch_year))::BIGINT AS market_flights
FROM {{flights}} GROUP BY launch_year, provider_id
