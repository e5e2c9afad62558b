SELECT program_id, min(program_name) AS program_name, count(*) AS flights,
    sum(1 / program_count) AS weighted_flights, avg(succeeded::INT) AS success_rate,
    min(launch_year) AS first_year, max(launch_year) AS last_year
FROM {{flights}} JOIN {{launch_program_bridge}} USING (launch_id)
GROUP BY program_id
