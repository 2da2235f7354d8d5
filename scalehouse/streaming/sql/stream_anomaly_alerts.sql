-- Accepted log records with an implausible gross weight.
WITH weigh_readings AS {{decode_readings}}
SELECT kafka_partition, kafka_offset, ingest_ts, event_id, device_id, site_id, gross_weight,
    {{device_capacity}} AS max_capacity_kg,
    CASE
        WHEN gross_weight < 1 THEN 'BELOW_RANGE'
        WHEN gross_weight > 15000 THEN 'ABOVE_RANGE'
        WHEN gross_weight > nullif(max_capacity_kg, 0) THEN 'OVER_CAPACITY'
    END AS anomaly
FROM {{bronze_accepted}}
WHERE anomaly IS NOT NULL
