-- Each verdict of the typed changelog with the span of time in which it was in force.
WITH timed AS (
    SELECT *, max(record_ms) OVER (PARTITION BY msg_key ORDER BY src_offset, src_partition) AS from_ms
    FROM verdict_history
    WHERE msg_key IS NOT NULL
)
SELECT msg_key AS domain, coalesce(suspect, false) AS suspect, record_ms, src_offset, from_ms,
       lead(from_ms, 1, 9223372036854775807)
           OVER (PARTITION BY msg_key ORDER BY src_offset, src_partition) AS to_ms
FROM timed
QUALIFY NOT deleted AND from_ms < to_ms
