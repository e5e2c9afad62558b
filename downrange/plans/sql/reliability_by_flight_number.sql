SELECT flight_no, count(*) AS vehicles,
    count(*) FILTER (outcome = 'success') AS successes,
    count(*) FILTER (outcome = 'partial_failure') AS partial_failures,
    count(*) FILTER (outcome = 'failure') AS failures,
    successes / vehicles AS success_rate, partial_failures / vehicles AS partial_rate,
    failures / vehicles AS failure_rate
FROM {{flights}} GROUP BY flight_no
