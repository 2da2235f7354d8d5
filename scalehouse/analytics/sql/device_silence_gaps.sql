-- Pauses of more than 600 seconds between a device's arrivals.
WITH pauses AS (
    SELECT device_id, ingest_ts AS silent_from,
        lead(ingest_ts) OVER (PARTITION BY device_id ORDER BY ingest_ts) AS silent_until
    FROM (SELECT DISTINCT device_id, ingest_ts FROM {{delivered_readings}} WHERE device_id IS NOT NULL)
)
SELECT *, date_sub('second', silent_from, coalesce(silent_until, TIMESTAMP '2024-01-31 00:15:00')) AS silence_s
FROM pauses
WHERE coalesce(silent_until, TIMESTAMP '2024-01-31 00:15:00') > silent_from + INTERVAL 600 SECOND
