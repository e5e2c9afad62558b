-- The rows of `text_rows` with silver's types, outcome and cast errors.
WITH parsed AS (
    SELECT *, {
        net: CASE WHEN regexp_full_match(net, {{instant_pattern}})
            THEN make_timestamp(epoch_us(try_cast(net AS TIMESTAMPTZ))) END,
        last_updated: CASE WHEN regexp_full_match(last_updated, {{instant_pattern}})
            THEN make_timestamp(epoch_us(try_cast(last_updated AS TIMESTAMPTZ))) END,
        status_id: nullif(regexp_extract(status_id, '^(\d{1,18})(\.0)?$', 1), '')::BIGINT,
        provider_id: nullif(regexp_extract(provider_id, '^(\d{1,18})(\.0)?$', 1), '')::BIGINT,
        config_id: nullif(regexp_extract(config_id, '^(\d{1,18})(\.0)?$', 1), ''),
        mission_id: nullif(regexp_extract(mission_id, '^(\d{1,18})(\.0)?$', 1), '')::BIGINT,
        orbit_id: nullif(regexp_extract(orbit_id, '^(\d{1,18})(\.0)?$', 1), '')::BIGINT,
        pad_id: nullif(regexp_extract(pad_id, '^(\d{1,18})(\.0)?$', 1), '')::BIGINT,
        ingest_date: CASE WHEN regexp_full_match(ingest_date, '\d{8}')
            THEN try_strptime(ingest_date, '%Y%m%d')::DATE END
    } AS typed
    FROM text_rows
)
SELECT
    * EXCLUDE (typed) REPLACE (
        typed.net AS net, typed.last_updated AS last_updated, typed.status_id AS status_id,
        typed.provider_id AS provider_id, typed.config_id AS config_id,
        typed.mission_id AS mission_id, typed.orbit_id AS orbit_id, typed.pad_id AS pad_id,
        typed.ingest_date AS ingest_date
    ),
    CASE
        WHEN typed.status_id IN (3, 9) THEN 'success'
        WHEN typed.status_id = 4 THEN 'failure'
        WHEN typed.status_id = 7 THEN 'partial_failure'
        WHEN typed.status_id IN (1, 2, 5, 6, 8) THEN 'pending'
        ELSE 'unknown'
    END AS outcome,
    coalesce(typed.status_id IN (3, 4, 7, 9), false) AS is_outcome_known,
    list_sort(list_distinct([
        CASE WHEN parsed.net IS NOT NULL AND typed.net IS NULL THEN 'net' END,
        CASE WHEN parsed.last_updated IS NOT NULL AND typed.last_updated IS NULL
            THEN 'last_updated' END,
        CASE WHEN parsed.status_id IS NOT NULL AND typed.status_id IS NULL THEN 'status_id' END,
        CASE WHEN parsed.provider_id IS NOT NULL AND typed.provider_id IS NULL
            THEN 'provider_id' END,
        CASE WHEN parsed.config_id IS NOT NULL AND typed.config_id IS NULL THEN 'config_id' END,
        CASE WHEN parsed.mission_id IS NOT NULL AND typed.mission_id IS NULL THEN 'mission_id' END,
        CASE WHEN parsed.orbit_id IS NOT NULL AND typed.orbit_id IS NULL THEN 'orbit_id' END,
        CASE WHEN parsed.pad_id IS NOT NULL AND typed.pad_id IS NULL THEN 'pad_id' END,
        CASE WHEN parsed.ingest_date IS NOT NULL AND typed.ingest_date IS NULL
            THEN 'ingest_date' END
    ])) AS cast_errors
FROM parsed
