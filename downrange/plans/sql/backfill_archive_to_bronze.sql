WITH candidate_rows AS {{flatten_pages_to_staging}}
SELECT * FROM {{newest_rows}}
