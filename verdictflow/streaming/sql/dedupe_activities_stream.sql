-- uses: decoded_messages
SELECT src_partition, src_offset, record_ms, activity_id, user_id, domain
FROM decoded_messages
WHERE topic = 'activity' AND readable
QUALIFY activity_id IS NULL
    OR row_number() OVER (PARTITION BY activity_id ORDER BY src_offset, src_partition) = 1
