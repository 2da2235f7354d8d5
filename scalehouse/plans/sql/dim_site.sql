-- Each staged site, numbered in order.
SELECT
    row_number() OVER (ORDER BY site_id NULLS LAST) AS site_sk,
    site_id,
    coalesce(site_name, site_id) AS site_name,
    coalesce(region, 'Unknown') AS region,
    TIMESTAMP '2024-01-31 00:15:00' AS updated_at
FROM (SELECT DISTINCT site_id FROM {{staging_view}})
LEFT JOIN {{named_plants}} USING (site_id)
