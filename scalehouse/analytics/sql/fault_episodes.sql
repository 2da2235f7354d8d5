-- Unbroken runs of faulty readings per device.
WITH placed AS (
    SELECT *,
        row_number() OVER in_order AS place,
        row_number() OVER (PARTITION BY device_id, device_status ORDER BY event_ts, event_id) AS place_in_status,
        lead(event_ts) OVER in_order AS next_ts
    FROM {{timed_readings}}
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_ts, event_id)
),
episodes AS (
    SELECT device_id,
        row_number() OVER (PARTITION BY device_id ORDER BY min(place)) AS episode_no,
        min(event_ts) AS started_at,
        max(event_ts) AS last_fault_at,
        last(next_ts ORDER BY place) AS recovered_at,
        count(*) AS reading_count,
        sum(net_weight_kg) AS total_net_weight_kg
    FROM placed
    WHERE device_status = 'FAULT'
    GROUP BY device_id, place - place_in_status
)
SELECT *,
    date_sub('second', started_at, recovered_at) AS repair_s,
    date_sub('second', lag(recovered_at) OVER (PARTITION BY device_id ORDER BY episode_no), started_at)
        AS since_previous_s
FROM episodes
