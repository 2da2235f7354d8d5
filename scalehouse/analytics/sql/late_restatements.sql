-- Windows with readings that their first quarter-hourly refresh did not see.
WITH reading AS (
    SELECT *,
        time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start,
        time_bucket(INTERVAL 15 MINUTE, event_ts) + INTERVAL 15 MINUTE AS published_at,
        time_bucket(INTERVAL 15 MINUTE, silver_ts) + INTERVAL 15 MINUTE AS seen_at
    FROM {{timed_readings}}
)
SELECT site_id, window_start, published_at,
    count(*) FILTER (silver_ts < published_at) AS published_count,
    coalesce(sum(net_weight_kg) FILTER (silver_ts < published_at), 0) AS published_kg,
    count(*) AS final_count,
    sum(net_weight_kg) AS final_kg,
    count(DISTINCT seen_at) FILTER (silver_ts >= published_at) AS restatements,
    max(seen_at) AS settled_at
FROM reading
GROUP BY site_id, window_start, published_at
HAVING final_count > published_count
