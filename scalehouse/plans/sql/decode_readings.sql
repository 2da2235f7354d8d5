-- The twelve top-level members of each payload that is a JSON object.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS payload FROM weigh_log
),
objects AS (
    SELECT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS doc FROM texts
)
SELECT
    doc ->> 'event_id' AS event_id,
    doc ->> 'device_id' AS device_id,
    doc ->> 'site_id' AS site_id,
    doc ->> 'material_code' AS material_code,
    try_cast((doc -> 'gross_weight')::VARCHAR AS DOUBLE) AS gross_weight,
    try_cast((doc -> 'tare_weight')::VARCHAR AS DOUBLE) AS tare_weight,
    try_cast((doc -> 'net_weight')::VARCHAR AS DOUBLE) AS net_weight,
    doc ->> 'unit_of_measure' AS unit_of_measure,
    doc ->> 'device_status' AS device_status,
    doc ->> 'operator_id' AS operator_id,
    doc ->> 'shift' AS shift,
    doc ->> 'event_ts' AS event_ts,
    kafka_partition,
    kafka_offset,
    make_timestamp(epoch_us(ingest_ts)) AS ingest_ts,
    doc IS NOT NULL AS is_object
FROM objects
