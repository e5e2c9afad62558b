WITH busy AS (
    SELECT provider_id, date_trunc('month', net)::DATE AS month_start, count(*) AS n
    FROM {{flights}} WHERE net_precision_name IN ('Second', 'Minute', 'Hour', 'Day', 'Month')
    GROUP BY ALL
),
months AS (
    SELECT provider_id,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM busy GROUP BY provider_id
)
SELECT months.*, coalesce(n, 0) AS flights,
    (sum(coalesce(n, 0)) OVER (
        PARTITION BY months.provider_id ORDER BY months.month_start ROWS 11 PRECEDING
    ))::BIGINT AS trailing_12_months
FROM months
LEFT JOIN busy
    ON busy.provider_id IS NOT DISTINCT FROM months.provider_id
    AND busy.month_start = months.month_start
