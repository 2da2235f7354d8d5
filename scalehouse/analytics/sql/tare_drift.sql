-- The least-squares line of tare against days before the device's last reading.
WITH points AS (
    SELECT device_id, tare_weight_kg::DOUBLE AS tare,
        date_sub('second', max(event_ts) OVER (PARTITION BY device_id), event_ts) / 86400 AS age
    FROM {{staging_view}}
    WHERE NOT is_late
)
SELECT device_id, count(*) AS reading_count, avg(tare) AS mean_tare_kg,
    if(min(age) < 0, regr_slope(tare, age), NULL) AS slope_kg_per_day,
    if(min(age) < 0, regr_intercept(tare, age), NULL) AS latest_fitted_kg
FROM points
GROUP BY device_id
