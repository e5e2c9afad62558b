-- The hundred newest records that flew last, typed.
WITH text_rows AS {{newest_records}}
SELECT *, row_number() OVER (ORDER BY net DESC, launch_id) AS place
FROM {{typed_rows}}
WHERE is_outcome_known AND net IS NOT NULL
QUALIFY place <= 100
