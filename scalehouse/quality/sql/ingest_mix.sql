-- Fresh, duplicate and corrupt records of the raw log.
WITH weigh_readings AS {{decode_readings}}
SELECT count(*) AS total_records,
    count(DISTINCT event_id) FILTER (reject_reason IS NULL) AS fresh_records,
    count(*) FILTER (reject_reason IS NULL) - fresh_records AS duplicate_records,
    count(reject_reason) AS corrupt_records,
    count(*) FILTER (NOT is_object) AS undecodable_records
FROM {{classified_readings}}
