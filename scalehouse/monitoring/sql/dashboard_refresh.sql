-- Rows and control total of each panel.
SELECT 'kpi_summary' AS panel, count(*) AS row_count, sum(total_net_kg) AS control_total FROM {{kpi_summary}}
UNION ALL SELECT 'recent_throughput', count(*), sum(reading_count)::DECIMAL(38, 3) FROM {{recent_throughput}}
UNION ALL SELECT 'site_totals_for_day', count(*), sum(total_kg) FROM {{site_totals_for_day}}
UNION ALL SELECT 'recent_readings', count(*), sum(net_weight_kg) FROM {{recent_readings}}
UNION ALL SELECT 'device_board', count(*), sum(max_capacity_kg)::DECIMAL(38, 3) FROM {{device_board}}
UNION ALL SELECT 'device_list', count(*), NULL FROM {{device_list}}
UNION ALL SELECT 'device_history', count(*), NULL FROM {{device_history}}
UNION ALL SELECT 'reject_summary', count(*), sum(bronze_reject)::DECIMAL(38, 3) FROM {{reject_summary}}
