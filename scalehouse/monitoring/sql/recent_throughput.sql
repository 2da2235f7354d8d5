-- The newest 288 throughput rows of the chosen sites.
SELECT row_number() OVER (ORDER BY window_start DESC, site_id) AS row_rank, window_start, site_id, reading_count
FROM {{agg_throughput_5m}}
WHERE site_id IN {{chosen_sites}}
QUALIFY row_rank <= 288
