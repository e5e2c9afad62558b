-- Each stored launch's verdict, and the `pos` of the raw record that it rests on.
WITH candidate_rows AS (SELECT * FROM bronze_launches),
kept AS {{newest_rows}},
raw AS {{stream_page_ingest}},
cells AS (
    SELECT launch_id, pos, to_json(kept) AS ours, to_json(raw) AS theirs,
        unnest(json_keys(to_json(kept))[2:18]) AS field
    FROM kept JOIN raw USING (launch_id, source_file)
),
compared AS (
    SELECT launch_id, pos, coalesce(list(field ORDER BY field) FILTER (
        regexp_replace(ours ->> field, if(ends_with(field, '_id'), '\.0$', '^'), '')
        IS DISTINCT FROM
        regexp_replace(theirs ->> field, if(ends_with(field, '_id'), '\.0$', '^'), '')
    ), []) AS differing_columns
    FROM cells GROUP BY launch_id, pos
    QUALIFY row_number() OVER (PARTITION BY launch_id ORDER BY len(differing_columns), pos) = 1
)
SELECT launch_id, source_file,
    CASE
        WHEN source_file NOT IN (SELECT source_file FROM {{archived_pages}})
            THEN 'page_not_archived'
        WHEN differing_columns IS NULL THEN 'record_not_found'
        WHEN len(differing_columns) = 0 THEN 'match'
        ELSE 'differs'
    END AS verdict,
    differing_columns, pos
FROM kept LEFT JOIN compared USING (launch_id)
