-- Load and anomalies per device and hour.
SELECT device_id, date_trunc('hour', event_ts) AS hour_start,
    count(*) AS reading_count,
    count(*) FILTER (is_anomaly) AS anomaly_count,
    avg(gross_weight) FILTER (dq_gross_ok) AS avg_load_kg,
    max(gross_weight) FILTER (dq_gross_ok) AS max_load_kg,
    avg_load_kg / nullif(max_capacity_kg, 0) AS utilisation
FROM {{flag_weight_anomalies}}
JOIN (SELECT event_id, event_ts, dq_gross_ok FROM {{silver_build}}) USING (event_id)
WHERE event_ts IS NOT NULL
GROUP BY device_id, max_capacity_kg, hour_start
