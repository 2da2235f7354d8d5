-- Event ids that occur more than once.
SELECT event_id,
    count(*) AS occurrences,
    count(DISTINCT (kafka_partition, kafka_offset)) AS deliveries,
    count(DISTINCT (
        device_id, site_id, material_code, gross_weight, tare_weight, net_weight,
        unit_of_measure, device_status, operator_id, shift, event_ts
    )) AS variants,
    min(ingest_ts) AS first_ingest_ts,
    max(ingest_ts) AS last_ingest_ts
FROM {{delivered_readings}}
GROUP BY event_id
HAVING count(event_id) > 1
