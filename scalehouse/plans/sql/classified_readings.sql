-- Every delivered reading with the first rule that it breaks, if any.
SELECT *,
    CASE
        WHEN event_id IS NULL OR device_id IS NULL THEN 'NULL_KEY_FIELD'
        WHEN least(gross_weight, tare_weight) < 0 THEN 'NEGATIVE_WEIGHT'
        WHEN gross_weight < tare_weight THEN 'GROSS_LT_TARE'
        WHEN device_status NOT IN ('OK', 'CALIB_WARN', 'FAULT') THEN 'UNKNOWN_STATUS'
        WHEN shift NOT IN ('DAY', 'EVENING', 'NIGHT') THEN 'UNKNOWN_SHIFT'
        WHEN gross_weight IS NULL OR tare_weight IS NULL OR device_status IS NULL OR shift IS NULL THEN 'OTHER'
    END AS reject_reason
FROM {{delivered_readings}}
