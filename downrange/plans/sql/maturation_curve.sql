WITH curve AS (
    SELECT config_id, flight_no, launch_id, successes_so_far AS successes,
        count(*) FILTER (outcome = 'partial_failure') OVER so_far AS partial_failures,
        count(*) FILTER (outcome = 'failure') OVER so_far AS failures,
        flight_no::DOUBLE AS n, successes / n AS p, 1.959963984540054::DOUBLE AS z,
        z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS reach
    FROM {{flights}}
    WINDOW so_far AS (PARTITION BY config_id ORDER BY flight_no)
)
SELECT * EXCLUDE (n, p, z, reach),
    p AS success_rate, partial_failures / n AS partial_rate, failures / n AS failure_rate,
    if(p = 0, 0, (p + z * z / (2 * n) - reach) / (1 + z * z / n)) AS band_low,
    if(p = 1, 1, (p + z * z / (2 * n) + reach) / (1 + z * z / n)) AS band_high
FROM curve
