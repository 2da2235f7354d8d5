-- Silver of the raw log.
WITH weigh_readings AS (SELECT * EXCLUDE (is_object) FROM {{decode_readings}})
SELECT * FROM {{silver_build}}
