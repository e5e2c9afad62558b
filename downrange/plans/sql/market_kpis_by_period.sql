WITH grains (grain, fine_enough) AS (
    VALUES
        ('month', ['Second', 'Minute', 'Hour', 'Day', 'Month']),
        ('quarter', ['Second', 'Minute', 'Hour', 'Day', 'Month', 'Quarter']),
        ('year', ['Second', 'Minute', 'Hour', 'Day', 'Month', 'Quarter', 'Year'])
),
counted AS (
    SELECT grain, date_trunc(grain, net)::DATE AS period_start,
        unnest(['provider', 'vehicle']) AS unit,
        unnest([provider_id::VARCHAR, config_id]) AS unit_id,
        succeeded, if(succeeded, mass, NULL) AS delivered, reused
    FROM {{detailed_flights}} JOIN grains ON list_contains(fine_enough, net_precision_name)
)
SELECT grain, period_start, unit, unit_id, count(*) AS flights,
    flights / sum(count(*)) OVER market AS share,
    sum(delivered) AS mass_kg,
    mass_kg / nullif(sum(sum(delivered)) OVER market, 0) AS mass_share,
    count(delivered) / nullif(count(*) FILTER (succeeded), 0) AS mass_coverage,
    avg(reused::INT) AS reuse_rate,
    count(reused) / count(*) AS reuse_coverage
FROM counted
GROUP BY grain, period_start, unit, unit_id
WINDOW market AS (PARTITION BY grain, period_start, unit)
