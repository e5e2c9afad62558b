WITH grains (grain, fine_enough) AS (
    VALUES
        ('day', ['Second', 'Minute', 'Hour', 'Day']),
        ('month', ['Second', 'Minute', 'Hour', 'Day', 'Month']),
        ('quarter', ['Second', 'Minute', 'Hour', 'Day', 'Month', 'Quarter']),
        ('year', ['Second', 'Minute', 'Hour', 'Day', 'Month', 'Quarter', 'Year'])
)
SELECT grain, date_trunc(grain, net)::DATE AS period_start,
    count(*) FILTER (list_contains(fine_enough, net_precision_name)) AS precise_launches,
    count(*) - precise_launches AS coarse_launches, count(*) AS all_launches
FROM {{silver_launches}}, grains
WHERE net IS NOT NULL
GROUP BY grain, period_start
