-- Every delivered reading, with its ingest time in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(ingest_ts)) AS ingest_ts)
FROM weigh_readings
