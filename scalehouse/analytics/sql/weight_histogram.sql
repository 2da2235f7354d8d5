-- Readings per material and 250 kg bin.
SELECT material_code, (floor(net_weight_kg / 250) * 250)::INT AS bin_start_kg,
    count(*) AS reading_count,
    count(*) / sum(count(*)) OVER (PARTITION BY material_code) AS share,
    sum(count(*)) OVER (PARTITION BY material_code ORDER BY bin_start_kg)
        / sum(count(*)) OVER (PARTITION BY material_code) AS cumulative_share
FROM {{staging_view}}
GROUP BY material_code, bin_start_kg
