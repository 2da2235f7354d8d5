-- The sites that the dashboard shows by default.
SELECT site_id FROM {{named_plants}}
