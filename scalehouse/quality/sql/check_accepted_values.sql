-- Site, status and shift codes outside their lists.
SELECT 'site_id' AS column_name, site_id AS bad_value, count(*) AS row_count
FROM weigh_readings WHERE site_id NOT IN ('SITE_A', 'SITE_B', 'SITE_C', 'SITE_D') GROUP BY site_id
UNION ALL
SELECT 'device_status', device_status, count(*)
FROM weigh_readings WHERE device_status NOT IN ('OK', 'CALIB_WARN', 'FAULT') GROUP BY device_status
UNION ALL
SELECT 'shift', shift, count(*)
FROM weigh_readings WHERE shift NOT IN ('DAY', 'EVENING', 'NIGHT') GROUP BY shift
