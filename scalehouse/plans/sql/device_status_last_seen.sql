-- The last load time of each device, site and status.
SELECT device_id, site_id, device_status,
    {{device_capacity}} AS max_capacity_kg,
    {{calibration_state}} AS calibration_state,
    max(silver_ts) AS updated_at
FROM {{staging_view}}
GROUP BY device_id, site_id, device_status
