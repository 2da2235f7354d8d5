-- Each dead letter after its repair, against the Silver of all readings with those repairs.
WITH tidied AS (
    SELECT DISTINCT * REPLACE (
        translate(trim(device_status, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS device_status,
        translate(trim(shift, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS shift
    )
    FROM {{bronze_rejects}}
),
on_duty AS (
    WITH weigh_readings AS (
        SELECT * EXCLUDE (reject_reason) REPLACE (
            '' AS event_id, '' AS device_id, 0.0 AS gross_weight, 0.0 AS tare_weight, 'OK' AS device_status, 'DAY' AS shift
        )
        FROM tidied
    )
    SELECT kafka_partition, kafka_offset, ['NIGHT', 'DAY', 'EVENING', 'NIGHT'][(hour(event_ts) + 10) // 8] AS by_time
    FROM {{flagged_copies}}
),
repaired AS (
    SELECT * EXCLUDE (by_time) REPLACE (if(shift IN ('DAY', 'EVENING', 'NIGHT'), shift, coalesce(by_time, shift)) AS shift)
    FROM tidied JOIN on_duty USING (kafka_partition, kafka_offset)
),
accepted AS {{bronze_accepted}}
SELECT * FROM (
    WITH weigh_readings AS (SELECT * FROM accepted UNION ALL BY NAME SELECT * EXCLUDE (reject_reason) FROM repaired)
    SELECT r.kafka_partition, r.kafka_offset, r.event_id, r.reject_reason, r.device_status, r.shift,
        judged.reject_reason AS remaining_reason,
        CASE
            WHEN remaining_reason IS NOT NULL THEN 'STILL_REJECTED'
            WHEN (kept.kafka_partition, kept.kafka_offset) <> (r.kafka_partition, r.kafka_offset) THEN 'DUPLICATE'
            WHEN r.event_id IN (SELECT event_id FROM accepted) THEN 'REPLACED'
            ELSE 'INSERTED'
        END AS outcome
    FROM repaired r
    JOIN {{classified_readings}} judged USING (kafka_partition, kafka_offset)
    LEFT JOIN {{silver_build}} kept ON kept.event_id = r.event_id
)
