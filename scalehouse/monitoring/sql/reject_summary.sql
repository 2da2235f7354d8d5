-- Accepted and rejected deliveries.
SELECT count(*) - count(reject_reason) AS bronze_ok,
    count(reject_reason) AS bronze_reject,
    100 * count(reject_reason) / greatest(count(*), 1) AS reject_pct
FROM {{classified_readings}}
