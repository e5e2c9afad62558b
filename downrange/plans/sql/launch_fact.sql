-- The fact table of the bronze rows in `candidate_rows`.
WITH text_rows AS {{newest_rows}}
SELECT launch_id, net, net::DATE AS launch_date, year(net)::INT AS launch_year, net_precision_name,
    config_id, provider_id, pad_id, orbit_id, status_id, outcome, is_outcome_known,
    {{in_market}} AS in_scope
FROM {{typed_rows}}
