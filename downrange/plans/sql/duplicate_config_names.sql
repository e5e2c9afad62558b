SELECT normalized_name, list(id ORDER BY id) AS ids, count(*) AS id_count,
    count(DISTINCT name) AS spellings
FROM {{current_catalog}} WHERE normalized_name <> ''
GROUP BY normalized_name HAVING count(*) > 1
