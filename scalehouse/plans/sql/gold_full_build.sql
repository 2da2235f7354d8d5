-- Rows, weight and test outcome of each published model.
WITH measured (model, row_count, total_net_weight_kg) AS (
    SELECT 'staging_view', count(*), sum(net_weight_kg) FROM {{staging_view}}
    UNION ALL SELECT 'dim_site', count(*), NULL FROM {{dim_site}}
    UNION ALL SELECT 'dim_material', count(*), NULL FROM {{dim_material}}
    UNION ALL SELECT 'dim_device', count(*), NULL FROM {{dim_device}}
    UNION ALL SELECT 'fact_weighments', count(*), sum(net_weight_kg) FROM {{fact_weighments}}
    UNION ALL SELECT 'agg_throughput_5m', count(*), sum(total_net_weight_kg) FROM {{agg_throughput_5m}}
    UNION ALL SELECT 'agg_site_daily', count(*), sum(total_net_weight_kg) FROM {{agg_site_daily}}
)
SELECT *
FROM measured
JOIN (
    SELECT model, count(*) AS tests, count(*) FILTER (NOT passed) AS failed_tests
    FROM {{data_test_suite}}
    GROUP BY model
) USING (model)
