SELECT source_file, landed_at, if(json_valid(body), 'no_results', 'not_json') AS defect,
    strlen(body) AS bytes,
    min(landed_at) FILTER (page IS NOT NULL) OVER (PARTITION BY source_file) AS archived_at
FROM {{judged_landings}}
QUALIFY page IS NULL
