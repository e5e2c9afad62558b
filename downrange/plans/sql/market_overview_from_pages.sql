WITH text_rows AS {{backfill_archive_to_bronze}}
SELECT year(net)::INT AS launch_year, provider_id, min(provider_name) AS provider_name,
    count(*) AS launches,
    count(*) FILTER (status_id IN (3, 9)) AS successes,
    count(*) FILTER (status_id = 7) AS partial_failures,
    count(*) FILTER (status_id = 4) AS failures,
    successes / launches AS success_rate,
    launches / sum(launches) OVER (PARTITION BY launch_year) AS share
FROM {{typed_rows}}
WHERE net IS NOT NULL AND is_outcome_known AND {{in_market}}
GROUP BY launch_year, provider_id
