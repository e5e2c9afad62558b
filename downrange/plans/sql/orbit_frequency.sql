SELECT orbit_name, count(*) AS launches,
    row_number() OVER (ORDER BY count(*) DESC, orbit_name NULLS LAST) AS place
FROM {{newest_records}} WHERE gap IS NULL GROUP BY orbit_name
