-- Silver after the re-sent readings: the earlier copy wins, and the stored one on a tie.
WITH rivals AS (
    SELECT *, false AS resent FROM {{silver_build}}
    UNION ALL
    SELECT *, true FROM (WITH weigh_readings AS (SELECT * FROM resent_readings) SELECT * FROM {{silver_build}})
)
SELECT * EXCLUDE (resent),
    CASE
        WHEN NOT resent THEN 'KEPT'
        WHEN count(*) OVER (PARTITION BY event_id) = 2 THEN 'REPLACED'
        ELSE 'INSERTED'
    END AS outcome
FROM rivals
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, kafka_partition, kafka_offset, resent) = 1
