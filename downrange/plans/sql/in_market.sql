-- Whether a typed row belongs to the orbital market.
orbit_name IS DISTINCT FROM 'Suborbital'
    AND coalesce(
        config_id IN (SELECT config_id FROM vehicle_classes WHERE vehicle_class = 'orbital'), false
    )
