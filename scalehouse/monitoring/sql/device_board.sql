-- The devices now at the chosen sites.
SELECT row_number() OVER (ORDER BY site_id, device_id) AS row_rank,
    device_id, site_id, device_status, calibration_state, max_capacity_kg, updated_at,
    CASE device_status WHEN 'FAULT' THEN 2 WHEN 'CALIB_WARN' THEN 1 ELSE 0 END AS severity
FROM {{dim_device}}
WHERE site_id IN {{chosen_sites}}
