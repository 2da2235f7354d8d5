-- Each staged reading with the number of the first incremental run that sees it.
SELECT *, CASE WHEN silver_ts < '2024-01-11' THEN 1 WHEN silver_ts < '2024-01-21' THEN 2 ELSE 3 END AS run_no
FROM {{staging_view}}
