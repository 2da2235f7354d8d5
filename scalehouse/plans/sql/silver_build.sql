-- The earliest accepted copy of each event.
SELECT *
FROM {{flagged_copies}}
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, kafka_partition, kafka_offset) = 1
