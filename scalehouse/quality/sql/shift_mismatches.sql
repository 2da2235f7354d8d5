-- Readings whose shift does not fit their UTC hour.
SELECT event_id, device_id, site_id, event_ts, shift,
    CASE
        WHEN hour(event_ts) BETWEEN 6 AND 13 THEN 'DAY'
        WHEN hour(event_ts) BETWEEN 14 AND 21 THEN 'EVENING'
        ELSE 'NIGHT'
    END AS expected_shift
FROM {{silver_build}}
WHERE event_ts IS NOT NULL AND shift <> expected_shift
