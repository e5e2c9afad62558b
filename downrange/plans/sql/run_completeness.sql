WITH runs AS (
    SELECT feed, ingest_date, sum(records)::BIGINT AS records,
        min(declared_total) AS declared_min, max(declared_total) AS declared_max,
        max(page_no) - count(DISTINCT page_no) AS missing_pages,
        arg_max(next_url IS NULL, page_no) AS reached_end
    FROM {{archived_pages}} GROUP BY feed, ingest_date
),
ids AS (
    SELECT feed, ingest_date, count(DISTINCT launch_id) AS n FROM {{archived_records}} GROUP BY ALL
)
SELECT feed, ingest_date, records, coalesce(n, 0) AS distinct_ids, declared_min, declared_max,
    declared_max - distinct_ids AS shortfall, missing_pages, reached_end,
    (reached_end AND missing_pages = 0 AND shortfall = 0 AND declared_min = declared_max) IS TRUE
        AS is_complete
FROM runs LEFT JOIN ids USING (feed, ingest_date)
