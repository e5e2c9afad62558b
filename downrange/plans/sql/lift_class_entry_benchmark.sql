WITH pooled AS (
    SELECT
        CASE
            WHEN leo_capacity >= 50000 THEN 'super_heavy'
            WHEN leo_capacity >= 20000 THEN 'heavy'
            WHEN leo_capacity >= 2000 THEN 'medium'
            WHEN leo_capacity > 0 THEN 'small'
            ELSE 'unknown'
        END AS lift_class,
        life_year, count(*) AS vehicles, count(*) FILTER (flights > 0) AS active_vehicles,
        avg(flights) AS mean_flights, max(flights) AS best_flights, max(share) AS best_share,
        nullif(sum(flights), 0)::DOUBLE AS n, sum(successes) / n AS p,
        1.959963984540054::DOUBLE AS z
    FROM {{new_vehicle_first_three_years}} GROUP BY 1, 2
)
SELECT * EXCLUDE (n, p, z, reach), p AS success_rate,
    (p + z * z / (2 * n) - reach) / (1 + z * z / n) AS band_low,
    (p + z * z / (2 * n) + reach) / (1 + z * z / n) AS band_high
FROM (SELECT *, z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS reach FROM pooled)
