-- Weights outside their ranges, and fact keys whose member had not been seen by the dimensions' run.
WITH staged AS {{readings_by_run}},
silver AS {{silver_build}},
weights AS (
    UNPIVOT (SELECT gross_weight, tare_weight, net_weight FROM silver) ON * INTO NAME column_name VALUE weight
    UNION ALL
    UNPIVOT (SELECT gross_weight_kg, tare_weight_kg, net_weight_kg FROM staged) ON * INTO NAME column_name VALUE weight
),
members AS (
    SELECT column_name, min(run_no) OVER (PARTITION BY column_name, member) AS known_from
    FROM (
        UNPIVOT (SELECT run_no, device_id AS device_sk, material_code AS material_sk, site_id AS site_sk FROM staged)
        ON device_sk, material_sk, site_sk INTO NAME column_name VALUE member
    )
),
counted AS (
    SELECT if(column_name LIKE '%kg', 'fact_weighments', 'silver_build') AS model, column_name,
        'accepted_range' AS test, NULL::INT AS dimension_run, count(weight) AS checked_rows,
        count(*) FILTER (weight NOT BETWEEN if(column_name LIKE 'gross%', 1, 0) AND 15000) AS failures
    FROM unnest(['gross_weight', 'tare_weight', 'net_weight', 'gross_weight_kg', 'tare_weight_kg', 'net_weight_kg'])
        AS tested (column_name)
    LEFT JOIN weights USING (column_name)
    GROUP BY column_name
    UNION ALL
    SELECT 'fact_weighments', column_name, 'relationships', run, count(known_from), count(*) FILTER (known_from > run)
    FROM (SELECT *, unnest([1, 3]) AS run FROM unnest(['device_sk', 'material_sk', 'site_sk']) AS tested (column_name))
    LEFT JOIN members USING (column_name)
    GROUP BY column_name, run
)
SELECT *, failures = 0 AS passed FROM counted
