SELECT row_number() OVER (ORDER BY source_file, pos) AS row_no,
    source_file, pos, launch_id, name, net
FROM {{archived_records}}
QUALIFY row_no <= 5
