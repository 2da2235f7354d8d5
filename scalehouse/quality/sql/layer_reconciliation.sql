-- The fate of every delivery, counted per site and ingest date.
WITH fates AS (
    SELECT site_id, ingest_ts, 'rejected' AS fate FROM {{bronze_rejects}}
    UNION ALL
    SELECT site_id, ingest_ts,
        CASE
            WHEN row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, kafka_partition, kafka_offset) > 1
                THEN 'duplicate'
            WHEN dq_gross_ok AND dq_net_matches THEN 'loaded'
            ELSE 'gated'
        END
    FROM {{flagged_copies}}
)
SELECT site_id, ingest_ts::DATE AS ingest_date,
    count(*) AS received,
    count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'duplicate') AS duplicates,
    count(*) FILTER (fate = 'gated') AS gated,
    count(*) FILTER (fate = 'loaded') AS loaded
FROM fates
GROUP BY site_id, ingest_date
