-- Members that JSON objects in the log carry beyond the declared twelve, or lack.
WITH objects AS (
    SELECT make_timestamp(epoch_us(ingest_ts)) AS arrived,
        list_distinct(try(json_keys(decode(msg_value)))) AS members,
        [
            'event_id', 'device_id', 'site_id', 'material_code', 'gross_weight', 'tare_weight', 'net_weight',
            'unit_of_measure', 'device_status', 'operator_id', 'shift', 'event_ts'
        ] AS declared
    FROM weigh_log
    WHERE try(json_type(decode(msg_value))) = 'OBJECT'
),
differences AS (
    SELECT member, 'UNDECLARED' AS drift, arrived
    FROM objects, unnest(members) AS found (member) WHERE NOT list_contains(declared, member)
    UNION ALL
    SELECT member, 'MISSING', arrived
    FROM objects, unnest(declared) AS expected (member) WHERE NOT list_contains(members, member)
)
SELECT member, drift, count(*) AS records, min(arrived) AS first_ingest_ts, max(arrived) AS last_ingest_ts
FROM differences
GROUP BY member, drift
