-- The three heaviest windows of each site and day.
SELECT site_id, window_start::DATE AS event_date,
    row_number() OVER (site_day ORDER BY total_net_weight_kg DESC, window_start)::INT AS peak_rank,
    window_start, reading_count, total_net_weight_kg,
    total_net_weight_kg::DOUBLE / nullif(sum(total_net_weight_kg) OVER site_day, 0) AS share_of_day
FROM {{agg_throughput_5m}}
WINDOW site_day AS (PARTITION BY site_id, window_start::DATE)
QUALIFY peak_rank <= 3
