SELECT source_file, feed, ingest_date, page_no, landed_at, records, sha256(body) AS body_sha256
FROM {{archived_pages}}
