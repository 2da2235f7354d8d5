-- Totals per site and five-minute window of event time.
SELECT site_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS reading_count,
    sum(net_weight_kg) AS total_net_weight_kg,
    {{mean_net_weight}} AS avg_net_weight_kg,
    count(*) FILTER (device_status = 'FAULT') AS fault_count,
    count(*) FILTER (is_late) AS late_count,
    TIMESTAMP '2024-01-31 00:15:00' AS refreshed_at
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start FROM {{timed_readings}})
GROUP BY site_id, window_start
