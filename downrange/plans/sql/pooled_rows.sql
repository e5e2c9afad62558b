SELECT * FROM {{staged_text}}
UNION ALL
SELECT * FROM bronze_launches
