WITH flown AS {{first_success_durations}},
endings AS (SELECT duration AS t, count(*) FILTER (observed) AS events FROM flown GROUP BY t),
shares AS (
    SELECT debut_decade, events * count(*) / sum(count(*)) OVER (PARTITION BY t) AS expected
    FROM endings JOIN flown ON duration >= t GROUP BY debut_decade, t, events
),
expectations AS (SELECT debut_decade, sum(expected) AS expected_events FROM shares GROUP BY ALL)
SELECT debut_decade, count(*) AS vehicles, count(*) FILTER (observed) AS observed_events,
    expected_events, observed_events / nullif(expected_events, 0) AS speed_ratio
FROM flown JOIN expectations USING (debut_decade)
GROUP BY debut_decade, expected_events
