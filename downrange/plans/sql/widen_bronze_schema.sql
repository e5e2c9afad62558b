WITH offered_rows AS {{newest_records_with_body}},
stored_rows AS (SELECT * FROM bronze_launches)
SELECT * FROM {{merged_rows}}
