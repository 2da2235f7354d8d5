-- After each run, Gold is what a full build of the readings loaded by then would be. A reading is loaded one
-- second after ingestion, and no later copy can change which copy of an event is the first.
WITH built AS (
    SELECT 1 AS run_no, * FROM (
        WITH weigh_readings AS (SELECT * FROM {{delivered_readings}} WHERE ingest_ts < '2024-01-10 23:59:59')
        SELECT * FROM {{gold_full_build}}
    )
    UNION ALL
    SELECT 2, * FROM (
        WITH weigh_readings AS (SELECT * FROM {{delivered_readings}} WHERE ingest_ts < '2024-01-20 23:59:59')
        SELECT * FROM {{gold_full_build}}
    )
    UNION ALL
    SELECT 3, * FROM {{gold_full_build}}
),
versions AS (SELECT DISTINCT device_id, run_no AS opened_in FROM {{readings_by_run}})
SELECT * EXCLUDE (tests) FROM built WHERE model <> 'staging_view'
UNION ALL
SELECT run_no, 'device_snapshot', (SELECT count(*) FROM versions WHERE opened_in <= run_no), NULL, 0
FROM (VALUES (1), (2), (3)) AS runs (run_no)
