SELECT config_id, flight_no, launch_id,
    net::DATE - first(net::DATE) OVER in_order AS days_since_first,
    net::DATE - lag(net::DATE) OVER in_order AS days_since_previous,
    count(*) OVER (PARTITION BY config_id ORDER BY net::DATE RANGE INTERVAL 364 DAYS PRECEDING)
        AS flights_last_365,
    coalesce(net_precision_name, '') NOT IN ('Second', 'Minute', 'Hour', 'Day') AS is_coarse
FROM {{flights}}
WINDOW in_order AS (PARTITION BY config_id ORDER BY flight_no)
