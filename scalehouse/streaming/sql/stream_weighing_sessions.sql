-- Runs of a device's readings that are at most 300 seconds apart.
WITH marked AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) > INTERVAL 300 SECOND AS opens
    FROM {{timed_readings}}
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY event_ts) AS session_no FROM marked
)
SELECT device_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
    count(*) AS reading_count,
    count(*) FILTER (device_status = 'FAULT') AS fault_count,
    sum(net_weight_kg) AS total_net_weight_kg
FROM numbered
GROUP BY device_id, session_no
