-- Each device as its latest staged reading describes it.
SELECT md5(device_id) AS device_sk, device_id, site_id, device_status,
    {{device_capacity}} AS max_capacity_kg,
    {{calibration_state}} AS calibration_state,
    silver_ts AS updated_at,
    true AS is_current
FROM {{staging_view}}
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY silver_ts DESC, event_ts DESC NULLS LAST, event_id DESC) = 1
