WITH candidate_rows AS (SELECT * FROM bronze_launches),
text_rows AS {{newest_rows}}
SELECT * FROM {{typed_rows}}
