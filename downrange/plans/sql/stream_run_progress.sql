WITH arrivals AS {{judged_landings}},
ids AS (
    SELECT feed, ingest_date, count(DISTINCT record ->> '$.id') AS n
    FROM (SELECT *, unnest(json_extract(page, '$.results[*]')) AS record FROM arrivals)
    GROUP BY feed, ingest_date
)
SELECT feed, ingest_date, count(*) AS landings, count(*) - count(page) AS broken_landings,
    count(DISTINCT source_file) FILTER (page IS NOT NULL) AS pages,
    coalesce(max(n), 0) AS distinct_ids, max(declared_total) AS declared_total,
    max(landed_at) AS last_landed_at
FROM arrivals LEFT JOIN ids USING (feed, ingest_date)
GROUP BY feed, ingest_date
