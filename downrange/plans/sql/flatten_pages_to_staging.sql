SELECT * EXCLUDE (pos, feed, record, gap) FROM {{archived_records}}
