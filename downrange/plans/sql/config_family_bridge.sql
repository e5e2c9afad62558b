SELECT config_id, entry.id AS family_id, min(entry.name) AS family_name,
    count(*) OVER (PARTITION BY config_id) AS family_count
FROM (SELECT config_id, unnest(families) AS entry FROM {{current_catalog}})
WHERE entry.id IS NOT NULL
GROUP BY config_id, family_id
