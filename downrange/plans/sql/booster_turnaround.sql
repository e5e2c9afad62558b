WITH uses AS (
    SELECT net::DATE AS flown_on,
        unnest(list_distinct([stage.launcher_id FOR stage IN launcher_stage])) AS launcher_id
    FROM {{detailed_flights}} WHERE net_precision_name IN ('Second', 'Minute', 'Hour', 'Day')
),
waits AS (
    SELECT *, flown_on - lag(flown_on) OVER (PARTITION BY launcher_id ORDER BY flown_on) AS wait
    FROM uses
)
SELECT launcher_id, count(*) AS flights,
    min(flown_on) AS first_flight, max(flown_on) AS last_flight,
    min(wait) AS min_days, median(wait::DOUBLE) AS median_days
FROM waits GROUP BY launcher_id HAVING count(*) > 1
