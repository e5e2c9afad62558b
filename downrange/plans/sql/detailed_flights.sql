-- Flights with their known payload mass and whether a booster was reused.
SELECT flights.*, launcher_stage,
    list_sum([payload.mass FOR payload IN payloads IF payload.mass >= 0]) AS mass,
    CASE
        WHEN len([1 FOR stage IN launcher_stage IF stage.reused]) > 0 THEN true
        WHEN len([1 FOR stage IN launcher_stage IF NOT stage.reused]) = len(launcher_stage)
            AND len(launcher_stage) > 0 THEN false
    END AS reused
FROM {{flights}} AS flights
LEFT JOIN launch_details USING (launch_id)
