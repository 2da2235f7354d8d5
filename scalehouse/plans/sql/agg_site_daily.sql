-- Totals per site and event date.
SELECT site_id, event_ts::DATE AS event_date,
    count(*) AS total_readings,
    sum(net_weight_kg) AS total_net_weight_kg,
    {{mean_net_weight}} AS avg_net_weight_kg,
    max(net_weight_kg) AS max_net_weight_kg,
    count(DISTINCT device_id) AS active_devices,
    count(DISTINCT material_code) AS distinct_materials,
    count(*) FILTER (device_status = 'FAULT') AS fault_readings,
    count(*) FILTER (is_late) AS late_readings,
    TIMESTAMP '2024-01-31 00:15:00' AS refreshed_at
FROM {{timed_readings}}
GROUP BY site_id, event_date
