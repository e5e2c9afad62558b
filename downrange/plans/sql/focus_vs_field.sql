WITH curve AS (
    SELECT config_id, net, flight_no, successes_so_far / flight_no AS success_rate FROM {{flights}}
),
chosen AS (
    SELECT config_id FROM curve GROUP BY config_id HAVING count(*) >= 10
    ORDER BY min(net) DESC, config_id LIMIT 1
)
SELECT focus.flight_no, focus.config_id, focus.success_rate, count(peer.config_id) AS peers,
    1 + count(*) FILTER (peer.success_rate > focus.success_rate) AS place,
    median(peer.success_rate) AS peer_median
FROM curve AS focus
LEFT JOIN curve AS peer ON peer.flight_no = focus.flight_no AND peer.config_id <> focus.config_id
WHERE focus.config_id = (FROM chosen)
GROUP BY ALL
