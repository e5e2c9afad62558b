WITH counts AS (SELECT *, max(launch_year) OVER () - 1 AS last_year FROM {{provider_years}}),
grid AS (
    SELECT DISTINCT provider_id, last_year,
        unnest(range(last_year - 4, last_year + 1)) AS launch_year
    FROM counts WHERE provider_id IS NOT NULL AND launch_year BETWEEN last_year - 4 AND last_year
),
trends AS (
    SELECT provider_id, unnest([last_year + 1, last_year + 2, last_year + 3]) AS forecast_year,
        regr_slope(coalesce(flights, 0), launch_year) AS slope,
        regr_intercept(coalesce(flights, 0), launch_year) AS intercept
    FROM grid LEFT JOIN counts USING (provider_id, last_year, launch_year)
    GROUP BY provider_id, last_year
),
forecasts AS (
    SELECT provider_id, forecast_year,
        round(greatest(intercept + slope * forecast_year, 0), 1) AS forecast_flights
    FROM trends
)
SELECT *,
    forecast_flights / nullif(sum(forecast_flights) OVER (PARTITION BY forecast_year), 0)
        AS forecast_share,
    dense_rank() OVER (PARTITION BY forecast_year ORDER BY forecast_flights DESC) AS place
FROM forecasts
