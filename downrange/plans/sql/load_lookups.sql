WITH pages AS (
    SELECT *, json_extract(try_cast(body AS JSON), '$.results[*]') AS results FROM lookup_pages
),
elements AS (
    SELECT *, unnest(results) AS element, unnest(range(len(results))) AS pos FROM pages
)
SELECT lookup_name,
    (element ->> '$.id')::BIGINT AS id,
    element ->> '$.name' AS name,
    element ->> '$.abbrev' AS abbrev,
    element ->> '$.description' AS description
FROM elements
WHERE json_type(element, '$.id') IN ('BIGINT', 'UBIGINT')
QUALIFY row_number() OVER (
    PARTITION BY lookup_name, id ORDER BY page_no DESC, source_file DESC, pos DESC
) = 1
