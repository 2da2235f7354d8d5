-- However it is streamed, throughput ends as the batch rollup.
SELECT * EXCLUDE (refreshed_at) FROM {{agg_throughput_5m}}
