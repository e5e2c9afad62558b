-- The earliest sound landing of each name.
SELECT * FROM {{judged_landings}}
WHERE page IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY landed_at) = 1
