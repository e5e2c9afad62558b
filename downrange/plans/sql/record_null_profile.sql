WITH records AS {{archived_records}}
SELECT member.key AS field,
    (SELECT count(*) FROM records) - count(*) FILTER (member.type <> 'NULL') AS null_count,
    (SELECT count(*) FROM records) - count(*) AS absent_count,
    (SELECT count(*) FROM records) AS total
FROM records, json_each(record) AS member
WHERE json_type(record) = 'OBJECT'
GROUP BY member.key
