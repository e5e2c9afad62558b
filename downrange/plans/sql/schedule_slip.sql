SELECT provider_id, count(*) AS launches, count(*) FILTER (slip <= 0) AS on_time,
    on_time / launches AS on_time_rate, avg(slip) AS mean_slip_days,
    median(slip::DOUBLE) AS median_slip_days, max(slip) AS max_slip_days
FROM {{launch_slips}} GROUP BY provider_id
