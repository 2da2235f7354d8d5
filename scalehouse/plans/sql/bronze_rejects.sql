-- The deliveries that break a rule.
SELECT *
FROM {{classified_readings}}
WHERE reject_reason IS NOT NULL
