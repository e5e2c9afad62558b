WITH days AS (
    SELECT unnest(generate_series(min(net)::DATE, max(net)::DATE, INTERVAL 1 DAY))::DATE AS d
    FROM {{silver_launches}}
)
SELECT d AS launch_date, (decade(d) * 10)::INT AS decade, year(d)::INT AS year,
    quarter(d)::INT AS quarter, month(d)::INT AS month, day(d)::INT AS day,
    isodow(d)::INT AS iso_weekday
FROM days
