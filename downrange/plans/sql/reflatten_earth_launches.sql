SELECT * FROM {{newest_records_with_body}} WHERE celestial_body = 'Earth'
