-- Reject rate and leading reason per device and ingest date.
WITH reasons AS (
    SELECT device_id, ingest_ts::DATE AS ingest_date, reject_reason, count(*) AS n, count(reject_reason) AS bad
    FROM {{classified_readings}}
    GROUP BY ALL
)
SELECT device_id, ingest_date,
    sum(n)::BIGINT AS received,
    sum(bad)::BIGINT AS rejected,
    rejected / received AS reject_rate,
    reject_rate > 0.10 AS breached,
    first(reject_reason ORDER BY bad DESC, reject_reason) AS top_reason,
    max(bad) AS top_reason_count
FROM reasons
GROUP BY device_id, ingest_date
HAVING sum(bad) > 0
