-- Every record of the raw log with the table that it belongs in.
WITH weigh_readings AS (SELECT * EXCLUDE (is_object) FROM {{decode_readings}})
SELECT if(reject_reason IS NULL, 'BRONZE', 'REJECT') AS destination, * FROM {{classified_readings}}
