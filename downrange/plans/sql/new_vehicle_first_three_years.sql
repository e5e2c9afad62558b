WITH flown AS (SELECT config_id, net::DATE AS flown_on, succeeded FROM {{flights}}),
daily AS (SELECT flown_on, count(*) AS n FROM flown GROUP BY flown_on),
debuts AS (
    SELECT config_id, unnest([1, 2, 3]) AS life_year, min(flown_on) AS debut_date
    FROM flown GROUP BY config_id
),
spans AS (
    SELECT *, debut_date + 365 * (life_year - 1) AS first_day, first_day + 364 AS last_day
    FROM debuts WHERE last_day <= (SELECT max(flown_on) FROM flown)
),
market AS (
    SELECT config_id, life_year, coalesce(sum(n), 0)::BIGINT AS market_flights
    FROM spans LEFT JOIN daily ON flown_on BETWEEN first_day AND last_day GROUP BY ALL
)
SELECT config_id, life_year, debut_date, leo_capacity,
    count(*) FILTER (flown_on BETWEEN first_day AND last_day) AS flights,
    count(*) FILTER (flown_on BETWEEN first_day AND last_day AND succeeded) AS successes,
    avg(succeeded::INT) FILTER (flown_on <= last_day) AS success_rate_so_far,
    market_flights, flights / nullif(market_flights, 0) AS share
FROM spans
JOIN market USING (config_id, life_year)
JOIN flown USING (config_id)
JOIN vehicle_classes USING (config_id)
GROUP BY config_id, life_year, debut_date, leo_capacity, market_flights
