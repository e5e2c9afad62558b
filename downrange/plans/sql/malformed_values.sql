WITH candidate_rows AS (SELECT * FROM bronze_launches),
errors AS (SELECT launch_id, unnest(cast_errors) AS column_name FROM {{silver_launches}})
SELECT column_name, to_json(as_written) ->> column_name AS value,
    count(*) AS launches, min(launch_id) AS example_launch_id
FROM errors JOIN {{newest_rows}} AS as_written USING (launch_id)
GROUP BY 1, 2
