WITH mentions AS (
    SELECT last_updated,
        unnest(['provider', 'pad', 'orbit', 'status']) AS dimension,
        unnest([provider_id, pad_id, orbit_id, status_id]) AS id,
        unnest([provider_name, pad_name, orbit_name, status_name]) AS spelling
    FROM {{silver_launches}}
),
used AS (
    SELECT dimension, id, count(DISTINCT spelling) AS spellings, count(*) AS launches,
        first(spelling ORDER BY last_updated DESC NULLS LAST, spelling)
            FILTER (spelling IS NOT NULL) AS latest_name
    FROM mentions WHERE id IS NOT NULL GROUP BY dimension, id
),
listed AS (
    SELECT if(lookup_name = 'orbits', 'orbit', 'status') AS dimension, id, name
    FROM {{load_lookups}} WHERE lookup_name IN ('orbits', 'launch_statuses')
)
SELECT dimension, id, coalesce(name, latest_name) AS name,
    coalesce(spellings, 0) AS spellings, coalesce(launches, 0) AS launches
FROM used FULL JOIN listed USING (dimension, id)
