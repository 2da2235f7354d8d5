-- The daily rollup of Silver as it is after the re-sent readings.
WITH weigh_readings AS (
    SELECT * EXCLUDE (dq_gross_ok, dq_net_matches, is_late, silver_ts, outcome) REPLACE (event_ts::VARCHAR AS event_ts)
    FROM {{silver_upsert_batch}}
)
SELECT * EXCLUDE (refreshed_at) FROM {{agg_site_daily}}
