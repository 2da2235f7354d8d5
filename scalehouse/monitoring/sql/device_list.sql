-- Every staged device in order.
SELECT row_number() OVER (ORDER BY device_id) AS row_rank, device_id
FROM {{staging_view}}
GROUP BY device_id
