-- Old and widened readings together, matched by column name.
SELECT * REPLACE (make_timestamp(epoch_us(ingest_ts)) AS ingest_ts)
FROM (
    SELECT 1 AS schema_version, * FROM weigh_readings
    UNION ALL BY NAME
    SELECT 2 AS schema_version, * FROM upgraded_readings
)
