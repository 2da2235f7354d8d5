-- The newest 500 weighings of the chosen sites that have a material.
SELECT row_number() OVER (ORDER BY event_ts DESC NULLS LAST, event_id) AS row_rank,
    event_id, event_ts, site_id, material_code, net_weight_kg
FROM {{staging_view}}
WHERE site_id IN {{chosen_sites}} AND material_code IS NOT NULL
QUALIFY row_rank <= 500
