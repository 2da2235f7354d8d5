-- Each staged material, numbered in order.
SELECT
    row_number() OVER (ORDER BY material_code NULLS LAST) AS material_sk,
    material_code,
    coalesce(category, 'Unknown') AS material_category,
    TIMESTAMP '2024-01-31 00:15:00' AS updated_at
FROM (SELECT DISTINCT material_code FROM {{staging_view}})
LEFT JOIN (
    VALUES
        ('STEEL_COIL', 'Ferrous Metal'),
        ('ALUMINUM_BILLET', 'Non-Ferrous Metal'),
        ('COPPER_WIRE', 'Non-Ferrous Metal'),
        ('PLASTIC_PELLET', 'Polymer'),
        ('RUBBER_BLOCK', 'Elastomer')
) AS categories (material_code, category) USING (material_code)
