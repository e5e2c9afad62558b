WITH records AS (
    SELECT * EXCLUDE (pos, feed, record, gap),
        record ->> '$.pad.celestial_body' AS celestial_body
    FROM {{archived_records}}
),
first_bodies AS (
    SELECT * EXCLUDE (celestial_body),
        first(celestial_body ORDER BY celestial_body NULLS FIRST) AS celestial_body
    FROM records GROUP BY ALL
),
text_rows AS (WITH candidate_rows AS (FROM first_bodies) FROM {{newest_rows}}),
judged AS (
    SELECT launch_id, config_id, celestial_body, vehicle_class,
        CASE
            WHEN celestial_body <> 'Earth' THEN 'non_earth_pad'
            WHEN coalesce(vehicle_class, '') NOT IN {{accepted_classes}} THEN 'unclassified'
            WHEN vehicle_class = 'orbital' AND orbit_name = 'Suborbital' THEN 'suborbital_override'
            ELSE vehicle_class
        END AS reason
    FROM {{typed_rows}} LEFT JOIN vehicle_classes USING (config_id)
)
SELECT * EXCLUDE (reason), reason = 'orbital' AS in_scope, reason AS scope_reason,
    coalesce(
        reason = 'non_earth_pad' AND vehicle_class IN ('orbital', 'suborbital')
        OR celestial_body = 'Earth' AND vehicle_class = 'non_earth_launch',
        false
    ) AS class_conflict
FROM judged
