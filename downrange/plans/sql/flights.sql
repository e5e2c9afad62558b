-- Flown market launches, numbered per vehicle.
SELECT *,
    year(net)::INT AS launch_year,
    (year(net) // 10 * 10)::INT AS decade,
    outcome = 'success' AS succeeded,
    row_number() OVER (PARTITION BY config_id ORDER BY net, launch_id) AS flight_no,
    count(*) FILTER (outcome = 'success')
        OVER (PARTITION BY config_id ORDER BY net, launch_id) AS successes_so_far
FROM {{market_launches}}
WHERE is_outcome_known AND net IS NOT NULL
