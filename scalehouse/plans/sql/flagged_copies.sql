-- Every accepted copy with its parsed time, quality flags and load time.
WITH split AS (
    SELECT *,
        regexp_extract(
            event_ts,
            '^(\d{4}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.\d+)?(?:Z|([+-])(\d\d):([0-5]\d))?$',
            ['day', 'clock', 'sign', 'hours', 'minutes']
        ) AS part
    FROM {{bronze_accepted}}
),
zoned AS (
    SELECT *,
        coalesce(try_cast(part.sign || part.hours AS INT) * 60 + try_cast(part.sign || part.minutes AS INT), 0) AS ahead
    FROM split
),
parsed AS (
    SELECT * EXCLUDE (part, ahead) REPLACE (
        CASE WHEN abs(ahead) <= 18 * 60
            THEN try_cast(part.day || ' ' || part.clock AS TIMESTAMP) - to_minutes(ahead)
        END AS event_ts
    )
    FROM zoned
)
SELECT *,
    gross_weight BETWEEN 1 AND 15000 AS dq_gross_ok,
    abs(net_weight - (gross_weight - tare_weight)) < 0.01::DOUBLE AS dq_net_matches,
    ingest_ts > event_ts + INTERVAL 5 MINUTE AS is_late,
    ingest_ts + INTERVAL 1 SECOND AS silver_ts
FROM parsed
