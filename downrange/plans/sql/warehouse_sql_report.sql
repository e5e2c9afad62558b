WITH known AS (
    SELECT fact.*, vehicle_class,
        count(*) OVER (PARTITION BY pad_id, vehicle_class, provider_id) AS by_provider
    FROM {{gold_star_schema}} AS fact LEFT JOIN vehicle_classes USING (config_id)
    WHERE is_outcome_known
),
pads AS (
    SELECT pad_id, vehicle_class, count(*) AS launches,
        count(*) FILTER (in_scope) AS market_launches, count(DISTINCT config_id) AS vehicles,
        min(launch_date) AS first_date, max(launch_date) AS last_date,
        first(provider_id ORDER BY by_provider DESC, provider_id)
            FILTER (provider_id IS NOT NULL) AS top_provider_id
    FROM known GROUP BY pad_id, vehicle_class
),
named AS {{gold_named_dimensions}}
SELECT pad_id, vehicle_class,
    (SELECT name FROM named WHERE dimension = 'pad' AND id = pad_id) AS pad_name,
    * EXCLUDE (pad_id, vehicle_class),
    (SELECT name FROM named WHERE dimension = 'provider' AND id = top_provider_id)
        AS top_provider_name,
    (SELECT make_timestamp(epoch_us(max(run_timestamp))) FROM load_audit WHERE status = 'success')
        AS loaded_at
FROM pads
