-- Staging after the last valid re-sent copy of each event has replaced its row.
WITH target AS {{staging_view}},
updates AS (
    WITH weigh_readings AS (SELECT * FROM resent_readings),
    flagged AS (
        SELECT *
        FROM {{flagged_copies}}
        QUALIFY row_number() OVER (
            PARTITION BY event_id ORDER BY ingest_ts DESC, kafka_partition DESC, kafka_offset DESC
        ) = 1
    )
    SELECT * FROM {{gated_and_typed}}
)
SELECT *, if(event_id IN (SELECT event_id FROM target), 'UPDATED', 'INSERTED') AS outcome FROM updates
UNION ALL
SELECT *, 'KEPT' FROM target ANTI JOIN updates USING (event_id)
