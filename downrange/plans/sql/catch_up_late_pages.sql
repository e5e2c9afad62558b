WITH punctual AS (
    SELECT source_file FROM {{archived_pages}} WHERE strftime(landed_at, '%Y%m%d') <= ingest_date
),
flat AS {{flatten_pages_to_staging}},
stored_rows AS (
    WITH candidate_rows AS (FROM flat SEMI JOIN punctual USING (source_file)) FROM {{newest_rows}}
),
offered_rows AS (
    WITH candidate_rows AS (FROM flat ANTI JOIN punctual USING (source_file)) FROM {{newest_rows}}
)
SELECT merged.*,
    CASE
        WHEN offered_rows.launch_id IS NULL THEN 'not_offered'
        WHEN stored_rows.launch_id IS NULL THEN 'inserted'
        WHEN merged.source_file = stored_rows.source_file THEN 'ignored'
        ELSE 'updated'
    END AS action
FROM {{merged_rows}} AS merged
LEFT JOIN stored_rows ON stored_rows.launch_id = merged.launch_id
LEFT JOIN offered_rows ON offered_rows.launch_id = merged.launch_id
