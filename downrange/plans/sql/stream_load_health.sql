SELECT make_timestamp(epoch_us(run_timestamp))::DATE AS load_date, count(*) AS loads,
    count(*) FILTER (status = 'failed') AS failed_loads,
    count(*) FILTER (status = 'success' AND rows_inserted = 0 AND rows_updated = 0) AS idle_loads,
    sum(if(status = 'success', rows_inserted, 0))::BIGINT AS rows_inserted,
    sum(if(status = 'success', rows_updated, 0))::BIGINT AS rows_updated,
    max(duration_seconds) AS max_duration_seconds
FROM load_audit GROUP BY 1
