-- The failures of each of the 30 declared tests.
WITH staged AS {{staging_view}},
fact AS {{fact_weighments}},
device AS {{dim_device}},
material AS {{dim_material}},
site AS {{dim_site}},
counted (model, column_name, test, failures) AS (
    SELECT 'staging_view', 'event_id', 'unique', count(*)
        FROM (SELECT 1 FROM staged GROUP BY event_id HAVING count(event_id) > 1)
    UNION ALL SELECT 'staging_view', 'event_id', 'not_null', count(*) - count(event_id) FROM staged
    UNION ALL SELECT 'staging_view', 'device_id', 'not_null', count(*) - count(device_id) FROM staged
    UNION ALL SELECT 'staging_view', 'site_id', 'not_null', count(*) - count(site_id) FROM staged
    UNION ALL SELECT 'staging_view', 'gross_weight_kg', 'not_null', count(*) - count(gross_weight_kg) FROM staged
    UNION ALL SELECT 'staging_view', 'net_weight_kg', 'not_null', count(*) - count(net_weight_kg) FROM staged
    UNION ALL SELECT 'staging_view', 'site_id', 'accepted_values', count(DISTINCT site_id)
        FROM staged WHERE site_id NOT IN ('SITE_A', 'SITE_B', 'SITE_C', 'SITE_D')
    UNION ALL SELECT 'staging_view', 'device_status', 'accepted_values', count(DISTINCT device_status)
        FROM staged WHERE device_status NOT IN ('OK', 'CALIB_WARN', 'FAULT')
    UNION ALL SELECT 'staging_view', 'shift', 'accepted_values', count(DISTINCT shift)
        FROM staged WHERE shift NOT IN ('DAY', 'EVENING', 'NIGHT')
    UNION ALL SELECT 'staging_view', 'gross_weight_kg', 'expression', count(*)
        FROM staged WHERE gross_weight_kg < tare_weight_kg
    UNION ALL SELECT 'fact_weighments', 'event_id', 'unique', count(*)
        FROM (SELECT 1 FROM fact GROUP BY event_id HAVING count(event_id) > 1)
    UNION ALL SELECT 'fact_weighments', 'event_id', 'not_null', count(*) - count(event_id) FROM fact
    UNION ALL SELECT 'fact_weighments', 'device_sk', 'not_null', count(*) - count(device_sk) FROM fact
    UNION ALL SELECT 'fact_weighments', 'material_sk', 'not_null', count(*) - count(material_sk) FROM fact
    UNION ALL SELECT 'fact_weighments', 'site_sk', 'not_null', count(*) - count(site_sk) FROM fact
    UNION ALL SELECT 'fact_weighments', 'net_weight_kg', 'not_null', count(*) - count(net_weight_kg) FROM fact
    UNION ALL SELECT 'dim_device', 'device_sk', 'unique', count(*)
        FROM (SELECT 1 FROM device GROUP BY device_sk HAVING count(device_sk) > 1)
    UNION ALL SELECT 'dim_device', 'device_id', 'unique', count(*)
        FROM (SELECT 1 FROM device GROUP BY device_id HAVING count(device_id) > 1)
    UNION ALL SELECT 'dim_device', 'device_sk', 'not_null', count(*) - count(device_sk) FROM device
    UNION ALL SELECT 'dim_device', 'device_id', 'not_null', count(*) - count(device_id) FROM device
    UNION ALL SELECT 'dim_material', 'material_sk', 'unique', count(*)
        FROM (SELECT 1 FROM material GROUP BY material_sk HAVING count(material_sk) > 1)
    UNION ALL SELECT 'dim_material', 'material_code', 'unique', count(*)
        FROM (SELECT 1 FROM material GROUP BY material_code HAVING count(material_code) > 1)
    UNION ALL SELECT 'dim_material', 'material_sk', 'not_null', count(*) - count(material_sk) FROM material
    UNION ALL SELECT 'dim_material', 'material_code', 'not_null', count(*) - count(material_code) FROM material
    UNION ALL SELECT 'dim_site', 'site_sk', 'unique', count(*)
        FROM (SELECT 1 FROM site GROUP BY site_sk HAVING count(site_sk) > 1)
    UNION ALL SELECT 'dim_site', 'site_id', 'unique', count(*)
        FROM (SELECT 1 FROM site GROUP BY site_id HAVING count(site_id) > 1)
    UNION ALL SELECT 'dim_site', 'site_sk', 'not_null', count(*) - count(site_sk) FROM site
    UNION ALL SELECT 'dim_site', 'site_id', 'not_null', count(*) - count(site_id) FROM site
    UNION ALL SELECT 'agg_throughput_5m', 'reading_count', 'not_null', count(*) - count(reading_count)
        FROM {{agg_throughput_5m}}
    UNION ALL SELECT 'agg_site_daily', 'total_net_weight_kg', 'not_null', count(*) - count(total_net_weight_kg)
        FROM {{agg_site_daily}}
)
SELECT *, failures = 0 AS passed FROM counted
