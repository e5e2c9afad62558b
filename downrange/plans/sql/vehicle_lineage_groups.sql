WITH RECURSIVE vehicles AS {{current_catalog}},
labels AS (
    SELECT id, 'family ' || unnest([entry.id FOR entry IN families]) AS label FROM vehicles
    UNION SELECT id, 'name ' || nullif(normalized_name, '') FROM vehicles
),
links AS (SELECT DISTINCT a.id, b.id AS other FROM labels AS a JOIN labels AS b USING (label)),
reach (id, other) AS (
    SELECT id, id FROM vehicles
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id
