-- Rows, events and staged net weight of every layer but the device history.
SELECT 'bronze' AS layer, 'weigh_readings_raw' AS table_name, count(*) AS row_count,
    count(DISTINCT event_id) AS distinct_events, NULL::DECIMAL(38, 3) AS total_net_weight_kg
FROM {{bronze_accepted}}
UNION ALL
SELECT 'bronze', 'weigh_readings_reject', count(*), count(DISTINCT event_id), NULL FROM {{bronze_rejects}}
UNION ALL
SELECT 'silver', 'weigh_readings_clean', count(*), count(DISTINCT event_id), NULL FROM {{silver_build}}
UNION ALL
SELECT if(model = 'staging_view', 'silver', 'gold'), if(model = 'staging_view', 'stg_weigh_readings', model), row_count,
    if(model IN ('staging_view', 'fact_weighments'), row_count, NULL), total_net_weight_kg
FROM {{gold_full_build}}
