-- Distinct landings with the parts of their name. `page` is null unless the landing is sound.
SELECT
    source_file,
    split_part(source_file, '_', 1) AS feed,
    split_part(source_file, '_', 2) AS ingest_date,
    regexp_extract(source_file, '_page([0-9]+)', 1)::BIGINT AS page_no,
    make_timestamp(epoch_us(landed_at)) AS landed_at,
    body,
    CASE WHEN json_type(try_cast(body AS JSON), '$.results') = 'ARRAY' THEN body END AS page,
    CASE WHEN json_type(page, '$.count') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(page ->> '$.count' AS BIGINT) END AS declared_total,
    page ->> '$.next' AS next_url,
    json_array_length(page, '$.results')::BIGINT AS records
FROM (SELECT DISTINCT * FROM launch_pages)
