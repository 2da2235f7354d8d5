-- Net weight at four depths, each with its share of the enclosing group.
WITH grouped AS (
    SELECT (3 - grouping(region) - grouping(site_id) - grouping(material_category))::INT AS depth,
        region, site_id, material_category,
        count(*) AS reading_count,
        sum(net_weight_kg) AS total_net_weight_kg,
        count(DISTINCT device_sk) AS active_devices
    FROM {{fact_weighments}}
    JOIN {{dim_site}} USING (site_sk)
    JOIN {{dim_material}} USING (material_sk)
    GROUP BY ROLLUP (region, site_id, material_category)
    HAVING count(*) > 0
)
SELECT child.*, child.total_net_weight_kg::DOUBLE / nullif(parent.total_net_weight_kg, 0) AS share_of_parent
FROM grouped AS child
LEFT JOIN grouped AS parent
    ON parent.depth = child.depth - 1
    AND (parent.depth < 1 OR parent.region = child.region)
    AND (parent.depth < 2 OR parent.site_id = child.site_id)
