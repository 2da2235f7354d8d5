-- Nulls in each of the twelve reading fields.
WITH filled AS (
    SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (kafka_partition, kafka_offset, ingest_ts)))
    FROM weigh_readings
)
SELECT column_name, row_count,
    row_count - filled_count AS null_count,
    null_count / greatest(row_count, 1) AS null_rate,
    null_rate <= 0.01 AS passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled_count)
