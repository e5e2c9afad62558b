WITH cohort AS (
    SELECT config_id FROM vehicle_classes WHERE vehicle_class = 'orbital'
    UNION (
        SELECT id::VARCHAR FROM vehicle_configs
        EXCEPT SELECT config_id FROM vehicle_classes
        EXCEPT SELECT config_id FROM {{silver_launches}}
    )
),
endings AS (
    SELECT coalesce(duration, 0) AS duration, count(*) FILTER (observed) AS events,
        count(*) - events AS censored
    FROM cohort LEFT JOIN {{first_success_durations}} USING (config_id) GROUP BY 1
),
risks AS (
    SELECT duration, (sum(events + censored) OVER (ORDER BY duration DESC))::BIGINT AS at_risk,
        events, censored
    FROM endings
)
SELECT *, product(1 - events / at_risk) OVER (ORDER BY duration) AS survival FROM risks
