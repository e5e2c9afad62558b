SELECT
    CASE grouping(feed, page_no) WHEN 0 THEN 'page' WHEN 1 THEN 'run' ELSE 'all' END AS row_level,
    feed, ingest_date, page_no, count(*) AS pages, coalesce(sum(records), 0)::BIGINT AS records,
    CASE WHEN grouping(feed) = 0 THEN max(declared_total) END AS declared_total
FROM {{archived_pages}}
GROUP BY GROUPING SETS ((feed, ingest_date, page_no), (feed, ingest_date), ())
