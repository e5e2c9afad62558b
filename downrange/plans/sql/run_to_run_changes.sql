WITH holdings AS (
    SELECT feed, ingest_date, launch_id, max(last_updated) AS version, true AS is_held
    FROM {{archived_records}} WHERE launch_id IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT feed, ingest_date, launch_id, version, coalesce(is_held, false) AS held
    FROM (SELECT DISTINCT feed, ingest_date FROM {{archived_pages}})
    JOIN (SELECT DISTINCT feed, launch_id FROM holdings) USING (feed)
    LEFT JOIN holdings USING (feed, ingest_date, launch_id)
)
SELECT feed, ingest_date, launch_id,
    CASE
        WHEN lag(held) OVER runs IS NULL THEN NULL
        WHEN held AND count(*) FILTER (held) OVER runs = 1 THEN 'added'
        WHEN held AND NOT lag(held) OVER runs THEN 'returned'
        WHEN held AND version IS DISTINCT FROM lag(version) OVER runs THEN 'revised'
        WHEN held OR NOT lag(held) OVER runs THEN NULL
        WHEN bool_or(held) OVER (runs ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
            THEN 'skipped'
        ELSE 'gone'
    END AS change_type
FROM grid
WINDOW runs AS (PARTITION BY feed, launch_id ORDER BY ingest_date)
QUALIFY change_type IS NOT NULL
