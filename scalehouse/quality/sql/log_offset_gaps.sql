-- Offsets missing between neighbouring records of a partition.
SELECT kafka_partition,
    kafka_offset + 1 AS first_missing,
    lead(kafka_offset) OVER in_order - 1 AS last_missing,
    lead(kafka_offset) OVER in_order - 1 - kafka_offset AS missing_count,
    arrived AS before_ingest_ts,
    lead(arrived) OVER in_order AS after_ingest_ts
FROM (SELECT DISTINCT kafka_partition, kafka_offset, make_timestamp(epoch_us(ingest_ts)) AS arrived FROM weigh_log)
WINDOW in_order AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
QUALIFY missing_count > 0
