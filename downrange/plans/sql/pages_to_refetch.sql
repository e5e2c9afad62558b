WITH pages AS {{archived_pages}},
runs AS (
    SELECT feed, ingest_date, coalesce(max(page_no), 0) AS highest,
        coalesce(arg_max(next_url IS NOT NULL, page_no), true) AS goes_on
    FROM (SELECT DISTINCT feed, ingest_date FROM {{judged_landings}})
    LEFT JOIN pages USING (feed, ingest_date)
    GROUP BY feed, ingest_date
),
due AS (
    SELECT feed, ingest_date, unnest(range(1, highest)) AS page_no, 'gap' AS reason FROM runs
    UNION ALL
    SELECT feed, ingest_date, highest + 1, 'unfinished' FROM runs WHERE goes_on
),
lacking AS (
    SELECT printf('%s_%s_page%03d.json', feed, ingest_date, page_no) AS source_file, *
    FROM due ANTI JOIN pages USING (feed, ingest_date, page_no)
)
SELECT lacking.*, pages.next_url AS resume_url,
    lacking.source_file IN (SELECT source_file FROM launch_pages) AS landed_broken
FROM lacking
LEFT JOIN pages ON pages.feed = lacking.feed AND pages.ingest_date = lacking.ingest_date
    AND pages.page_no = lacking.page_no - 1
