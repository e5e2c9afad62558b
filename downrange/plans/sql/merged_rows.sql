-- `stored_rows` after the guarded merge of `offered_rows`.
SELECT offered.* FROM stored_rows AS kept
JOIN offered_rows AS offered
    ON offered.launch_id = kept.launch_id AND offered.last_updated > kept.last_updated
UNION ALL BY NAME
SELECT * FROM stored_rows AS kept
WHERE NOT EXISTS (
    SELECT 1 FROM offered_rows AS offered
    WHERE offered.launch_id = kept.launch_id AND offered.last_updated > kept.last_updated
)
UNION ALL BY NAME
SELECT * FROM offered_rows ANTI JOIN stored_rows USING (launch_id)
