-- The five-minute rollup with the runs that brought each window a reading.
SELECT windows.* EXCLUDE (refreshed_at), max_silver_ts, first_run, last_run
FROM {{agg_throughput_5m}} AS windows
JOIN (
    SELECT site_id, time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start,
        max(silver_ts) AS max_silver_ts, min(run_no) AS first_run, max(run_no) AS last_run
    FROM {{readings_by_run}}
    GROUP BY ALL
) AS runs ON windows.site_id IS NOT DISTINCT FROM runs.site_id AND windows.window_start = runs.window_start
