-- Net weight of the chosen sites on the report day.
SELECT row_number() OVER (ORDER BY sum(net_weight_kg) DESC, site_id) AS row_rank,
    site_id, sum(net_weight_kg) AS total_kg
FROM {{staging_view}}
WHERE site_id IN {{chosen_sites}} AND event_ts::DATE = DATE '2024-01-30'
GROUP BY site_id
