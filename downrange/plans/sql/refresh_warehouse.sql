WITH old_rows AS {{modelled_rows}},
loaded AS {{load_staging_to_bronze}},
new_rows AS (WITH bronze_launches AS (FROM loaded) FROM {{modelled_rows}})
SELECT table_name, row_key,
    CASE
        WHEN old_rows.content IS NULL THEN 'added'
        WHEN new_rows.content IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_type
FROM old_rows FULL JOIN new_rows USING (table_name, row_key)
WHERE old_rows.content IS DISTINCT FROM new_rows.content
