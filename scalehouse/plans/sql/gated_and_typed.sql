-- The rows of a table "flagged" that pass both quality flags, with decimal weights.
SELECT event_id, device_id, site_id, material_code,
    try_cast(gross_weight::VARCHAR AS DECIMAL(12, 3)) AS gross_weight_kg,
    try_cast(tare_weight::VARCHAR AS DECIMAL(12, 3)) AS tare_weight_kg,
    try_cast(net_weight::VARCHAR AS DECIMAL(12, 3)) AS net_weight_kg,
    unit_of_measure, device_status, operator_id, shift, event_ts, ingest_ts,
    dq_gross_ok, dq_net_matches, is_late, silver_ts
FROM flagged
WHERE dq_gross_ok AND dq_net_matches
