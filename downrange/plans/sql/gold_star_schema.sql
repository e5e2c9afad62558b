WITH candidate_rows AS (SELECT * FROM bronze_launches)
SELECT * FROM {{launch_fact}}
