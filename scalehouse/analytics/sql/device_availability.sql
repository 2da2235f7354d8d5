-- Seconds in each status per device and day.
WITH spans AS (
    SELECT device_id, device_status, event_ts AS since,
        least(
            lead(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts, event_id), event_ts + INTERVAL 600 SECOND
        ) AS till,
        (event_ts::DATE + 1)::TIMESTAMP AS midnight
    FROM {{timed_readings}}
),
pieces AS (
    SELECT device_id, device_status, since::DATE AS status_date,
        date_sub('second', since, least(till, midnight)) AS held
    FROM spans
    UNION ALL
    SELECT device_id, device_status, midnight::DATE, date_sub('second', midnight, till) FROM spans
)
SELECT device_id, status_date,
    sum(if(device_status = 'OK', held, 0))::BIGINT AS ok_s,
    sum(if(device_status = 'CALIB_WARN', held, 0))::BIGINT AS warn_s,
    sum(if(device_status = 'FAULT', held, 0))::BIGINT AS fault_s,
    (ok_s + warn_s) / sum(held) AS availability
FROM pieces
WHERE held > 0
GROUP BY device_id, status_date
