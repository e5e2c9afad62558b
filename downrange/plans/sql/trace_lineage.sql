SELECT * EXCLUDE (pos) FROM {{traced_rows}}
