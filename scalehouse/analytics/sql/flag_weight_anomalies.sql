-- Whether each event's gross weight is implausible or above capacity.
SELECT event_id, device_id, gross_weight,
    {{device_capacity}} AS max_capacity_kg,
    NOT dq_gross_ok AS out_of_range,
    max_capacity_kg <> 0 AND gross_weight > max_capacity_kg AS over_capacity,
    out_of_range OR over_capacity AS is_anomaly
FROM {{silver_build}}
