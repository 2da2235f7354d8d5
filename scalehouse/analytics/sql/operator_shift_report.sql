-- Totals and rank of each operator in a shift.
SELECT site_id, (event_ts - INTERVAL 6 HOUR)::DATE AS shift_date, shift, operator_id,
    count(*) AS reading_count,
    count(*) FILTER (device_status = 'FAULT') AS fault_count,
    sum(net_weight_kg) AS total_net_weight_kg,
    rank() OVER (PARTITION BY site_id, shift_date, shift ORDER BY sum(net_weight_kg) DESC) AS weight_rank
FROM {{timed_readings}}
GROUP BY site_id, shift_date, shift, operator_id
