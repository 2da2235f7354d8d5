-- The stored keys, and new members numbered after the highest of them.
WITH staged AS {{staging_view}},
given AS (
    SELECT 'site' AS dimension, site_sk AS surrogate_key, site_id AS member FROM site_keys
    UNION ALL
    SELECT 'material', material_sk, material_code FROM material_keys
),
newcomers AS (
    (SELECT 'site' AS dimension, site_id AS member FROM staged UNION SELECT 'material', material_code FROM staged)
    EXCEPT
    SELECT dimension, member FROM given
)
SELECT *, false AS is_new FROM given
UNION ALL
SELECT dimension,
    (SELECT coalesce(max(surrogate_key), 0) FROM given WHERE given.dimension = newcomers.dimension)
        + row_number() OVER (PARTITION BY dimension ORDER BY member NULLS LAST),
    member,
    true
FROM newcomers
