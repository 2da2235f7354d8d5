-- The fact after three runs: members are numbered by the run that first sees them, then in order.
WITH reading AS {{readings_by_run}},
sites AS (
    SELECT site_id, row_number() OVER (ORDER BY min(run_no), site_id NULLS LAST) AS site_sk
    FROM reading GROUP BY site_id
),
materials AS (
    SELECT material_code, row_number() OVER (ORDER BY min(run_no), material_code NULLS LAST) AS material_sk
    FROM reading GROUP BY material_code
)
SELECT fact.* REPLACE (
    materials.material_sk AS material_sk,
    sites.site_sk AS site_sk,
    (['2024-01-11', '2024-01-21', '2024-01-31 00:15:00'])[run_no]::TIMESTAMP AS gold_loaded_at
)
FROM {{fact_weighments}} AS fact
JOIN reading USING (event_id)
LEFT JOIN materials USING (material_code)
LEFT JOIN sites USING (site_id)
