SELECT member.key AS field,
    CASE
        WHEN member.type IN ('BIGINT', 'UBIGINT') THEN 'integer'
        WHEN member.type = 'DOUBLE' THEN 'float'
        WHEN member.type = 'VARCHAR' THEN 'string'
        ELSE lower(member.type)
    END AS json_type,
    count(*) AS records, min(ingest_date) AS first_seen, max(ingest_date) AS last_seen
FROM {{archived_records}}, json_each(record) AS member
WHERE starts_with(record::VARCHAR, '{')
GROUP BY ALL
