SELECT launch_id,
    CASE WHEN json_type(record, '$.program') = 'ARRAY' THEN [
        CASE WHEN json_type(e) = 'OBJECT' THEN {
            id: if(json_type(e, '$.id') LIKE '%BIGINT', try_cast(e ->> 'id' AS BIGINT), NULL),
            name: if(json_type(e, '$.name') = 'VARCHAR', e ->> 'name', NULL)
        } END
        FOR e IN json_extract(record, '$.program[*]')
    ] END AS program,
    CASE WHEN json_type(record, '$.rocket.launcher_stage') = 'ARRAY' THEN [
        CASE WHEN json_type(e) = 'OBJECT' THEN {
            launcher_id: CASE WHEN json_type(e, '$.launcher_id') LIKE '%BIGINT'
                THEN try_cast(e ->> 'launcher_id' AS BIGINT) END,
            role: if(json_type(e, '$.role') = 'VARCHAR', e ->> 'role', NULL),
            reused: if(json_type(e, '$.reused') = 'BOOLEAN', (e ->> 'reused') = 'true', NULL)
        } END
        FOR e IN json_extract(record, '$.rocket.launcher_stage[*]')
    ] END AS launcher_stage,
    CASE WHEN json_type(record, '$.rocket.payloads') = 'ARRAY' THEN [
        CASE WHEN json_type(e) = 'OBJECT' THEN {
            id: if(json_type(e, '$.id') LIKE '%BIGINT', try_cast(e ->> 'id' AS BIGINT), NULL),
            kind: if(json_type(e, '$.kind') = 'VARCHAR', e ->> 'kind', NULL),
            mass: CASE WHEN json_type(e, '$.mass') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(e ->> 'mass' AS DOUBLE) END
        } END
        FOR e IN json_extract(record, '$.rocket.payloads[*]')
    ] END AS payloads,
    source_file
FROM {{newest_records}}
