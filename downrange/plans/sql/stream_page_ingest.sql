SELECT * EXCLUDE (feed, record, gap) FROM {{archived_records}}
