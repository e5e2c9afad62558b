-- Each launch's greatest version in the archive; the first to arrive on a tie.
SELECT * FROM {{archived_records}}
WHERE launch_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY launch_id ORDER BY last_updated DESC NULLS LAST, source_file, pos
) = 1
