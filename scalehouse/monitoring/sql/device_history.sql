-- Every stored version, ranked from the newest of its device.
SELECT scd_id, device_id,
    row_number() OVER (PARTITION BY device_id ORDER BY valid_from DESC, scd_id DESC) AS version_rank,
    device_status,
    {{calibration_state}} AS calibration_state,
    valid_from, valid_to,
    if(valid_to IS NULL, 'CURRENT', 'HISTORICAL') AS record_type
FROM device_versions
