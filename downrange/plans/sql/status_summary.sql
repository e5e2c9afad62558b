SELECT status_id, listed.name AS status_name, outcome, is_outcome_known, count(*) AS launches
FROM {{silver_launches}}
LEFT JOIN {{load_lookups}} AS listed ON lookup_name = 'launch_statuses' AND id = status_id
GROUP BY 1, 2, 3, 4
