SELECT provider_id,
    count(*) FILTER (is_outcome_known) AS known_outcomes,
    count(*) FILTER (outcome = 'success') AS successes,
    count(*) FILTER (outcome = 'partial_failure') AS partial_failures,
    count(*) FILTER (outcome = 'failure') AS failures,
    count(*) FILTER (outcome = 'pending') AS pending,
    count(*) FILTER (outcome = 'unknown') AS unknown_status,
    successes / nullif(known_outcomes, 0) AS success_rate,
    partial_failures / nullif(known_outcomes, 0) AS partial_rate,
    failures / nullif(known_outcomes, 0) AS failure_rate
FROM {{market_launches}} GROUP BY provider_id
