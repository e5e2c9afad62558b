WITH history AS (
    SELECT *,
        net IS NOT NULL AND row_number() OVER (ORDER BY net DESC NULLS LAST, launch_id) <= 100
            AS sampled
    FROM {{silver_launches}} WHERE is_outcome_known
),
fields AS (
    SELECT unnest([
        'name', 'net', 'net_precision_name', 'provider_id', 'config_id',
        'mission_id', 'mission_name', 'orbit_id', 'orbit_name', 'pad_id'
    ]) AS field
),
cells AS (
    SELECT field, sampled, (to_json(history) ->> field) IS NULL AS is_null FROM fields, history
)
SELECT field,
    count(*) FILTER (sampled AND is_null) AS sample_nulls,
    count(*) FILTER (is_null) AS history_nulls,
    avg(is_null::INT) FILTER (sampled) AS sample_rate,
    avg(is_null::INT) AS history_rate
FROM fields LEFT JOIN cells USING (field) GROUP BY field
