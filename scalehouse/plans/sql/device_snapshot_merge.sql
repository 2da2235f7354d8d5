-- The stored history after one snapshot of the device dimension.
WITH device AS {{dim_device}},
renewed AS (
    SELECT * FROM device
    WHERE NOT EXISTS (
        SELECT 1 FROM device_versions AS version
        WHERE version.device_id = device.device_id AND valid_to IS NULL AND valid_from >= device.updated_at
    )
),
decided AS (
    SELECT version.*, renewed.updated_at,
        CASE
            WHEN valid_to IS NOT NULL THEN 'KEPT'
            WHEN renewed.updated_at IS NOT NULL THEN 'SUPERSEDED'
            WHEN device_id NOT IN (SELECT device_id FROM device) THEN 'RETIRED'
            ELSE 'KEPT'
        END AS outcome
    FROM device_versions AS version LEFT JOIN renewed USING (device_id)
),
merged AS (
    SELECT device_id, scd_id, site_id, device_status, valid_from,
        CASE outcome
            WHEN 'SUPERSEDED' THEN updated_at
            WHEN 'RETIRED' THEN TIMESTAMP '2024-01-31 00:15:00'
            ELSE valid_to
        END AS valid_to,
        outcome
    FROM decided
    UNION ALL
    SELECT device_id, NULL, site_id, device_status, updated_at, NULL, 'OPENED' FROM renewed
)
SELECT device_id, scd_id AS stored_scd_id, site_id, device_status,
    {{device_capacity}} AS max_capacity_kg,
    {{calibration_state}} AS calibration_state,
    valid_from, valid_to, outcome
FROM merged
