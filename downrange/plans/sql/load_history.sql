SELECT run_id, row_number() OVER loads AS run_no, status,
    rows_in_source, rows_inserted, rows_updated,
    (sum(if(status = 'success', rows_inserted, 0)) OVER loads)::BIGINT AS total_inserted,
    status = 'success' AND rows_inserted = 0 AND rows_updated = 0 AS changed_nothing
FROM load_audit
WINDOW loads AS (ORDER BY run_timestamp, run_id)
