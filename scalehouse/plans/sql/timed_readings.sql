-- The staged rows that have an event time.
SELECT * FROM {{staging_view}} WHERE event_ts IS NOT NULL
