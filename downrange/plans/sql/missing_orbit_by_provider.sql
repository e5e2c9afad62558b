WITH providers AS (
    SELECT (year(net) // 10 * 10)::INT AS decade, provider_id, count(*) AS launches,
        count(*) FILTER (orbit_name IS NULL) AS no_orbit
    FROM {{silver_launches}} GROUP BY ALL
)
SELECT *, no_orbit / launches AS missing_rate,
    sum(no_orbit) OVER rest / sum(launches) OVER rest AS others_rate
FROM providers
WINDOW rest AS (
    PARTITION BY decade ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
