-- Reject rate per site and hour, sliding by quarter hours.
WITH windowed AS (
    SELECT site_id, reject_reason,
        time_bucket(INTERVAL 15 MINUTE, ingest_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {{classified_readings}}
)
SELECT site_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS received,
    count(reject_reason) AS rejected,
    rejected / received AS reject_rate,
    reject_rate > 0.10 AS breached
FROM windowed
GROUP BY site_id, window_start
