-- Per flown vehicle, its flights up to a first success, or all of them if it has none.
SELECT config_id,
    min(decade) AS debut_decade,
    coalesce(min(flight_no) FILTER (succeeded), count(*)) AS duration,
    bool_or(succeeded) AS observed
FROM {{flights}}
GROUP BY config_id
