SELECT * EXCLUDE (pos, feed, record, gap), record ->> '$.pad.celestial_body' AS celestial_body
FROM {{newest_records}}
