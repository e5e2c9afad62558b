-- A sheet is cut into fields, each with the comma or line end after it; line ends close records.
WITH sheets AS (
    SELECT sheet_file,
        regexp_extract_all(csv_text || chr(10), '("([^"]|"")*"|[^,\n]*?)(,|\r?\n)') AS tokens
    FROM review_sheets
),
tokens AS (
    SELECT sheet_file, unnest(tokens) AS token, unnest(range(len(tokens))) AS token_no FROM sheets
),
fields AS (
    SELECT sheet_file, token_no,
        regexp_replace(token, '(,|\r?\n)$', '') AS written,
        regexp_full_match(written, '"([^"]|"")*"') AS is_quoted,
        count(*) FILTER (ends_with(token, chr(10))) OVER (
            PARTITION BY sheet_file ORDER BY token_no ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW
        ) AS record_no
    FROM tokens
),
records AS (
    SELECT sheet_file, list(
        nullif(if(is_quoted, replace(written[2:-2], '""', '"'), written), '') ORDER BY token_no
    ) AS field
    FROM fields
    WHERE record_no > 0
    GROUP BY sheet_file, record_no
    HAVING count(*) = 8 AND bool_and(is_quoted OR NOT starts_with(written, '"'))
)
SELECT sheet_file, field[1] AS config_id, field[2] AS config_name,
    try_cast(field[3] AS INT) AS launch_count,
    try_cast(field[4] AS DOUBLE) AS leo_capacity,
    try_cast(field[5] AS DOUBLE) AS apogee,
    lower(field[6]) = 'true' AS is_placeholder,
    field[7] AS vehicle_class, field[8] AS notes
FROM records
WHERE field[1] IS NOT NULL
    AND field[7] IN {{accepted_classes}}
    AND (field[3] IS NULL OR regexp_full_match(field[3], '[+-]?\d+') AND launch_count IS NOT NULL)
    AND regexp_full_match(coalesce(field[4], '0'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND regexp_full_match(coalesce(field[5], '0'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND isfinite(coalesce(leo_capacity, 0)) AND isfinite(coalesce(apogee, 0))
    AND lower(coalesce(field[6], 'true')) IN ('true', 'false')
