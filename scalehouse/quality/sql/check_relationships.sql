-- Staged values without a row in their parent table.
WITH staged AS {{staging_view}},
orphaned (column_name, missing_value, silver_ts) AS (
    SELECT 'site_id', site_id, silver_ts FROM staged ANTI JOIN site_keys USING (site_id)
    UNION ALL
    SELECT 'material_code', material_code, silver_ts FROM staged ANTI JOIN material_keys USING (material_code)
    UNION ALL
    SELECT 'device_id', device_id, silver_ts FROM staged ANTI JOIN device_versions USING (device_id)
)
SELECT column_name, missing_value, count(*) AS row_count, min(silver_ts) AS first_silver_ts
FROM orphaned
WHERE missing_value IS NOT NULL
GROUP BY column_name, missing_value
