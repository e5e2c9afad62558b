WITH candidate_rows AS {{staged_text}},
offered_rows AS {{newest_rows}},
stored_rows AS (SELECT * FROM bronze_launches)
SELECT * FROM {{merged_rows}}
