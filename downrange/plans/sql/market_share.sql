WITH shares AS (
    SELECT * EXCLUDE (successes), flights / market_flights AS share FROM {{provider_years}}
)
SELECT shares.*,
    CASE WHEN shares.launch_year - 1 IN (SELECT launch_year FROM shares)
        THEN coalesce(earlier.share, 0) END AS previous_share
FROM shares
LEFT JOIN shares AS earlier
    ON earlier.launch_year = shares.launch_year - 1
    AND earlier.provider_id IS NOT DISTINCT FROM shares.provider_id
