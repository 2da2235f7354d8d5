-- Versions that are empty, or do not start where the earlier ones end.
WITH lasting AS (
    SELECT *, max(coalesce(valid_to, TIMESTAMP 'infinity')) OVER (
        PARTITION BY device_id ORDER BY valid_from, scd_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM device_versions
    WHERE valid_to IS NULL OR valid_to > valid_from
)
SELECT scd_id, device_id, valid_from, valid_to, if(valid_from < reach, 'OVERLAP', 'GAP') AS problem
FROM lasting WHERE valid_from <> reach
UNION ALL
SELECT scd_id, device_id, valid_from, valid_to, 'EMPTY' FROM device_versions WHERE valid_to <= valid_from
