-- uses: timed_activities
SELECT src_partition, src_offset, event_ms,
       CASE WHEN date_ms IS NOT NULL THEN 'own'
            WHEN date_text IS NOT NULL THEN 'invalid'
            WHEN event_ms IS NOT NULL THEN 'partition'
            ELSE 'none'
       END AS time_source
FROM timed_activities
WHERE topic = 'history'
