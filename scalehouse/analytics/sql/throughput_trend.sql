-- Every hour of each site's active days.
WITH reading AS {{timed_readings}},
grid AS (
    SELECT site_id, midnight + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT site_id, event_ts::DATE::TIMESTAMP AS midnight FROM reading)
),
hourly AS (
    SELECT grid.site_id, hour_start,
        count(event_id) AS reading_count,
        coalesce(sum(net_weight_kg), 0) AS total_net_weight_kg
    FROM grid
    LEFT JOIN reading ON grid.site_id IS NOT DISTINCT FROM reading.site_id AND hour_start = date_trunc('hour', event_ts)
    GROUP BY ALL
)
SELECT *,
    sum(total_net_weight_kg) OVER (PARTITION BY site_id, hour_start::DATE ORDER BY hour_start) AS day_to_date_kg,
    sum(reading_count) OVER (timeline RANGE INTERVAL 23 HOUR PRECEDING)::BIGINT AS readings_24h,
    reading_count - coalesce(
        max(reading_count) OVER (timeline RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 24 HOUR PRECEDING), 0
    ) AS change_from_yesterday
FROM hourly
WINDOW timeline AS (PARTITION BY site_id ORDER BY hour_start)
