-- The deliveries that break no rule.
SELECT * EXCLUDE (reject_reason)
FROM {{classified_readings}}
WHERE reject_reason IS NULL
