-- The keyed rows of `candidate_rows`. `newness` is 1 on each launch's newest.
SELECT *, row_number() OVER (
    PARTITION BY launch_id
    ORDER BY last_updated DESC NULLS LAST, source_file,
        name NULLS FIRST, slug NULLS FIRST, net NULLS FIRST, net_precision_name NULLS FIRST,
        status_id NULLS FIRST, status_name NULLS FIRST,
        provider_id NULLS FIRST, provider_name NULLS FIRST,
        config_id NULLS FIRST, config_name NULLS FIRST,
        mission_id NULLS FIRST, mission_name NULLS FIRST,
        orbit_id NULLS FIRST, orbit_name NULLS FIRST,
        pad_id NULLS FIRST, pad_name NULLS FIRST, ingest_date
) AS newness
FROM candidate_rows
WHERE launch_id IS NOT NULL
