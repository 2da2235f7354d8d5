-- The sites that have a name and a region.
SELECT * FROM (
    VALUES
        ('SITE_A', 'Charlotte Plant', 'Southeast'),
        ('SITE_B', 'Atlanta Facility', 'Southeast'),
        ('SITE_C', 'Houston Depot', 'South'),
        ('SITE_D', 'Nashville Hub', 'Southeast')
) AS plants (site_id, site_name, region)
