-- The four audits.
WITH silver AS {{silver_build}},
measured (check_name, check_value, threshold) AS (
    SELECT 'reject_rate', count(reject_reason) / greatest(count(*), 1), 0.10::DOUBLE FROM {{classified_readings}}
    UNION ALL
    SELECT 'null_rate', (count(*) - count(event_id)) / greatest(count(*), 1), 0.01 FROM silver
    UNION ALL
    SELECT 'freshness', coalesce(date_sub('second', max(ingest_ts), TIMESTAMP '2024-01-31 00:15:00'), 9999), 600
    FROM silver
    UNION ALL
    SELECT 'gold_gap', (count(*) - (SELECT count(*) FROM {{fact_weighments}})) / greatest(count(*), 1), 0.05 FROM silver
)
SELECT *, check_value <= threshold AS passed FROM measured
