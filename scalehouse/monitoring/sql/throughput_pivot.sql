-- Recent throughput with one column per site.
SELECT window_start,
    max(if(site_id = 'SITE_A', reading_count, 0)) AS site_a,
    max(if(site_id = 'SITE_B', reading_count, 0)) AS site_b,
    max(if(site_id = 'SITE_C', reading_count, 0)) AS site_c,
    max(if(site_id = 'SITE_D', reading_count, 0)) AS site_d
FROM {{recent_throughput}}
GROUP BY window_start
