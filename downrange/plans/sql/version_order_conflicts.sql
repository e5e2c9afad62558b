WITH text_rows AS (
    SELECT *, last_updated AS version FROM {{pooled_rows}}
    WHERE launch_id IS NOT NULL AND last_updated IS NOT NULL
),
launches AS (
    SELECT launch_id, max(version) AS text_winner, max(last_updated) AS latest_instant,
        count(DISTINCT version) AS versions, first(last_updated ORDER BY version DESC) AS winner
    FROM {{typed_rows}} GROUP BY launch_id
)
SELECT * EXCLUDE (winner), if(winner IS NULL, 'malformed_wins', 'older_wins') AS reason
FROM launches
WHERE latest_instant IS NOT NULL AND (winner IS NULL OR winner < latest_instant)
