-- Each rejected log record with the first valid copy of its event.
WITH valid AS (
    SELECT * FROM {{bronze_accepted}}
    UNION ALL
    SELECT * FROM (WITH weigh_readings AS (SELECT * FROM resent_readings) SELECT * FROM {{bronze_accepted}})
),
traced AS (
    SELECT DISTINCT kafka_partition, kafka_offset, event_id, reject_reason, ingest_ts AS rejected_at,
        (SELECT min(ingest_ts) FROM valid WHERE valid.event_id = letter.event_id) AS accepted_at
    FROM {{bronze_rejects}} AS letter
)
SELECT *,
    CASE
        WHEN event_id IS NULL THEN 'NO_ID'
        WHEN accepted_at IS NULL THEN 'LOST'
        WHEN accepted_at <= rejected_at THEN 'ALREADY_ACCEPTED'
        ELSE 'RECOVERED'
    END AS outcome
FROM traced
