-- One version per device and quarter hour in which it was loaded.
WITH seen AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, silver_ts) + INTERVAL 15 MINUTE AS snapshot_ts
    FROM {{staging_view}}
    QUALIFY row_number() OVER (
        PARTITION BY device_id, snapshot_ts ORDER BY silver_ts DESC, event_ts DESC NULLS LAST, event_id DESC
    ) = 1
)
SELECT device_id,
    silver_ts AS valid_from,
    lead(silver_ts) OVER (PARTITION BY device_id ORDER BY silver_ts) AS valid_to,
    snapshot_ts, site_id, device_status,
    {{device_capacity}} AS max_capacity_kg,
    {{calibration_state}} AS calibration_state
FROM seen
