SELECT launch_id, place, name, net, status_id, source_file FROM {{latest_flown_records}}
