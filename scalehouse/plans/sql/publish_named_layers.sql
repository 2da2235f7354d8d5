-- After each load, the layers are what a full build of the readings ingested by then would be.
SELECT 1 AS load_no, * FROM (
    WITH weigh_readings AS (SELECT * FROM {{delivered_readings}} WHERE ingest_ts < '2024-01-21')
    SELECT * FROM {{layer_sizes}}
)
UNION ALL
SELECT 2, * FROM {{layer_sizes}}
UNION ALL
SELECT load_no, 'gold', 'dim_device_snapshot', count(device_id), NULL, NULL
FROM (VALUES (1), (2)) AS loads (load_no)
LEFT JOIN (SELECT DISTINCT device_id, if(ingest_ts < '2024-01-21', 1, 2) AS opened_in FROM {{staging_view}})
    ON opened_in <= load_no
GROUP BY load_no
