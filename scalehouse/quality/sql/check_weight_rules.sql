-- Each log record once per weight rule that it breaks.
SELECT kafka_partition, kafka_offset, 'gross_at_least_tare' AS rule_name, event_id, gross_weight, tare_weight
FROM weigh_readings WHERE gross_weight < tare_weight
UNION
SELECT kafka_partition, kafka_offset, 'gross_in_range', event_id, gross_weight, tare_weight
FROM weigh_readings WHERE gross_weight < 1 OR gross_weight > 15000 OR isnan(gross_weight)
