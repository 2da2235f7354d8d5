-- Each weighing with the latest-starting version that covers its time.
SELECT event_id, reading.device_id, event_ts, net_weight_kg, scd_id,
    site_id AS version_site_id,
    device_status AS version_status,
    {{calibration_state}} AS calibration_state
FROM (SELECT event_id, device_id, event_ts, net_weight_kg FROM {{staging_view}}) AS reading
LEFT JOIN device_versions AS version
    ON version.device_id = reading.device_id
    AND valid_from <= event_ts
    AND event_ts < coalesce(valid_to, TIMESTAMP 'infinity')
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY valid_from DESC, scd_id DESC) = 1
