-- The audit at every full hour, over all that had arrived before it.
WITH delivered AS {{classified_readings}},
silver AS {{silver_build}},
hours AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(ingest_ts)), date_trunc('hour', max(ingest_ts)), INTERVAL 1 HOUR
    )) + INTERVAL 1 HOUR AS audit_ts
    FROM delivered
),
arrived AS (
    SELECT audit_ts, count(*) AS received, count(reject_reason) AS rejected
    FROM hours JOIN delivered ON ingest_ts < audit_ts
    GROUP BY audit_ts
),
kept AS (
    SELECT audit_ts, count(event_id) AS silver_rows, count(*) FILTER (dq_gross_ok AND dq_net_matches) AS fact_rows,
        coalesce(date_sub('second', max(ingest_ts), audit_ts), 9999) AS freshness_lag_s
    FROM hours LEFT JOIN silver ON ingest_ts < audit_ts
    GROUP BY audit_ts
)
SELECT audit_ts, received, rejected, silver_rows, fact_rows,
    rejected / received AS reject_rate,
    (silver_rows - fact_rows) / greatest(silver_rows, 1) AS gold_gap,
    freshness_lag_s,
    reject_rate <= 0.10 AND gold_gap <= 0.05 AND freshness_lag_s <= 600 AS passed
FROM arrived JOIN kept USING (audit_ts)
