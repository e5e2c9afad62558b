WITH old_fact AS {{gold_star_schema}},
loaded AS {{load_staging_to_bronze}},
new_fact AS (WITH candidate_rows AS (FROM loaded) FROM {{launch_fact}}),
tagged AS (
    SELECT launch_year, 'before' AS tag FROM old_fact
    UNION ALL SELECT launch_year, 'after' FROM new_fact
    UNION ALL SELECT launch_year, 'removed' FROM (FROM old_fact EXCEPT FROM new_fact)
    UNION ALL SELECT launch_year, 'added' FROM (FROM new_fact EXCEPT FROM old_fact)
)
SELECT launch_year,
    count(*) FILTER (tag = 'before') AS rows_before,
    count(*) FILTER (tag = 'after') AS rows_after,
    count(*) FILTER (tag = 'removed') AS rows_removed,
    count(*) FILTER (tag = 'added') AS rows_added,
    rows_removed + rows_added > 0 AS rewritten
FROM tagged GROUP BY launch_year
