-- The daily rollup of the raw log, with site attributes.
WITH weigh_readings AS (SELECT * EXCLUDE (is_object) FROM {{decode_readings}})
SELECT daily.site_id, site_name, region, daily.* EXCLUDE (site_id, refreshed_at)
FROM {{agg_site_daily}} AS daily
JOIN {{dim_site}} AS site ON daily.site_id IS NOT DISTINCT FROM site.site_id
