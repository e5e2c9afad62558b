WITH latest AS {{latest_flown_records}},
size AS (SELECT count(*) AS total FROM latest),
capacities AS {{capacity_profile}}
SELECT 'null_field' AS section, member.key AS item,
    (FROM size) - count(*) FILTER (member.type <> 'NULL') AS n, (FROM size) AS total
FROM latest, json_each(record) AS member GROUP BY member.key
UNION ALL
SELECT 'mission_gap', 'no_mission', count(*) FILTER (gap = 'no_mission'), count(*) FROM latest
UNION ALL
SELECT 'mission_gap', 'no_orbit', count(*) FILTER (gap = 'no_orbit'), count(*) FROM latest
UNION ALL
SELECT 'orbit', orbit_name, count(*), (FROM size) FROM latest WHERE gap IS NULL GROUP BY orbit_name
UNION ALL
SELECT 'leo_capacity', unnest(['null', 'zero', 'positive']),
    unnest([capacity_null, capacity_zero, capacity_positive]), fetched
FROM capacities
