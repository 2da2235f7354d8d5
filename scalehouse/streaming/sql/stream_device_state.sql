-- Each device's latest accepted reading by event time, and its totals.
SELECT device_id, site_id, device_status, event_ts AS last_event_ts,
    count(*) OVER device AS records,
    max(ingest_ts) OVER device AS last_ingest_ts,
    max(if(device_status = 'FAULT', event_ts, NULL)) OVER device AS last_fault_ts,
    TIMESTAMP '2024-01-31 00:15:00' > max(ingest_ts) OVER device + INTERVAL 600 SECOND AS is_stale
FROM {{flagged_copies}}
WINDOW device AS (PARTITION BY device_id)
QUALIFY row_number() OVER (
    device ORDER BY event_ts DESC NULLS LAST, ingest_ts DESC, kafka_partition DESC, kafka_offset DESC
) = 1
