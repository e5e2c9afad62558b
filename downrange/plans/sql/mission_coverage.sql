SELECT feed, ingest_date, count(*) AS records,
    count(*) FILTER (gap = 'no_mission') AS no_mission,
    count(*) FILTER (gap = 'no_orbit') AS mission_without_orbit,
    count(*) FILTER (gap IS NULL) AS with_orbit
FROM {{archived_records}} GROUP BY feed, ingest_date
