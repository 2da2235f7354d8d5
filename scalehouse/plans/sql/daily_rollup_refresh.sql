-- The daily rollup with the runs that brought each group a reading.
SELECT daily.* EXCLUDE (refreshed_at), max_silver_ts, first_run, last_run
FROM {{agg_site_daily}} AS daily
JOIN (
    SELECT site_id, event_ts::DATE AS event_date,
        max(silver_ts) AS max_silver_ts, min(run_no) AS first_run, max(run_no) AS last_run
    FROM {{readings_by_run}}
    GROUP BY ALL
) AS runs ON daily.site_id IS NOT DISTINCT FROM runs.site_id AND daily.event_date = runs.event_date
