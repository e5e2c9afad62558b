-- Every record of the archived pages, flat and as JSON.
WITH elements AS (
    SELECT source_file, feed, ingest_date,
        unnest(json_extract(page, '$.results[*]')) AS record,
        unnest(range(records)) AS pos
    FROM {{archived_pages}}
)
SELECT
    record ->> '$.id' AS launch_id,
    record ->> '$.name' AS name,
    record ->> '$.slug' AS slug,
    record ->> '$.net' AS net,
    record ->> '$.net_precision.name' AS net_precision_name,
    record ->> '$.last_updated' AS last_updated,
    record ->> '$.status.id' AS status_id,
    record ->> '$.status.name' AS status_name,
    record ->> '$.launch_service_provider.id' AS provider_id,
    record ->> '$.launch_service_provider.name' AS provider_name,
    record ->> '$.rocket.configuration.id' AS config_id,
    record ->> '$.rocket.configuration.name' AS config_name,
    record ->> '$.mission.id' AS mission_id,
    record ->> '$.mission.name' AS mission_name,
    record ->> '$.mission.orbit.id' AS orbit_id,
    record ->> '$.mission.orbit.name' AS orbit_name,
    record ->> '$.pad.id' AS pad_id,
    record ->> '$.pad.name' AS pad_name,
    source_file,
    ingest_date,
    pos,
    feed,
    record,
    CASE
        WHEN coalesce((record -> '$.mission')::VARCHAR, 'null') IN ('null', '{}') THEN 'no_mission'
        WHEN coalesce((record -> '$.mission.orbit')::VARCHAR, 'null') IN ('null', '{}')
            THEN 'no_orbit'
    END AS gap
FROM elements
