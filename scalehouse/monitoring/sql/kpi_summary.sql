-- Headline figures of the chosen sites.
SELECT count(*) AS total_readings,
    sum(net_weight_kg) AS total_net_kg,
    {{mean_net_weight}} AS avg_net_kg,
    count(*) FILTER (device_status = 'FAULT') AS fault_count,
    count(*) FILTER (is_late) AS late_count,
    date_sub('second', max(ingest_ts), TIMESTAMP '2024-01-31 00:15:00') AS freshness_lag_s
FROM {{staging_view}}
WHERE site_id IN {{chosen_sites}}
