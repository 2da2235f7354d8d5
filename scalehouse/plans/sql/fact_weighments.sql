-- Each staged reading with the keys of its device, material and site.
SELECT event_id, device_sk, material_sk, site_sk,
    gross_weight_kg, tare_weight_kg, net_weight_kg, unit_of_measure, device_status, operator_id, shift, is_late,
    event_ts, ingest_ts, silver_ts,
    TIMESTAMP '2024-01-31 00:15:00' AS gold_loaded_at
FROM {{staging_view}} AS reading
LEFT JOIN (SELECT device_id, device_sk FROM {{dim_device}}) USING (device_id)
LEFT JOIN {{dim_material}} USING (material_code)
LEFT JOIN {{dim_site}} USING (site_id)
