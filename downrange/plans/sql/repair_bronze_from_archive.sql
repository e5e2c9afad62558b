WITH candidate_rows AS (SELECT * FROM bronze_launches),
traced AS (SELECT *, differing_columns AS bad FROM {{traced_rows}})
SELECT launch_id,
    if('name' IN bad, raw.name, kept.name) AS name,
    if('slug' IN bad, raw.slug, kept.slug) AS slug,
    if('net' IN bad, raw.net, kept.net) AS net,
    if('net_precision_name' IN bad, raw.net_precision_name, kept.net_precision_name)
        AS net_precision_name,
    if('last_updated' IN bad, raw.last_updated, kept.last_updated) AS last_updated,
    if('status_id' IN bad, raw.status_id, kept.status_id) AS status_id,
    if('status_name' IN bad, raw.status_name, kept.status_name) AS status_name,
    if('provider_id' IN bad, raw.provider_id, kept.provider_id) AS provider_id,
    if('provider_name' IN bad, raw.provider_name, kept.provider_name) AS provider_name,
    if('config_id' IN bad, raw.config_id, kept.config_id) AS config_id,
    if('config_name' IN bad, raw.config_name, kept.config_name) AS config_name,
    if('mission_id' IN bad, raw.mission_id, kept.mission_id) AS mission_id,
    if('mission_name' IN bad, raw.mission_name, kept.mission_name) AS mission_name,
    if('orbit_id' IN bad, raw.orbit_id, kept.orbit_id) AS orbit_id,
    if('orbit_name' IN bad, raw.orbit_name, kept.orbit_name) AS orbit_name,
    if('pad_id' IN bad, raw.pad_id, kept.pad_id) AS pad_id,
    if('pad_name' IN bad, raw.pad_name, kept.pad_name) AS pad_name,
    source_file, kept.ingest_date, verdict
FROM {{newest_rows}} AS kept
JOIN traced USING (launch_id, source_file)
LEFT JOIN {{stream_page_ingest}} AS raw USING (launch_id, source_file, pos)
