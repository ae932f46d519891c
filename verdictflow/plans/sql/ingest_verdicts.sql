-- uses: json_objects
SELECT src_partition, src_offset, msg_key, record_ms,
       CASE WHEN object IS NOT NULL THEN 'verdict'
            WHEN value IS NULL OR regexp_full_match(value, '|\s*null\s*') THEN 'delete'
            ELSE 'unreadable'
       END AS kind,
       object ->> '$.domain' AS domain,
       if(object IS NULL, NULL, coalesce((object ->> '$.suspect') = 'true', false)) AS suspect,
       object ->> '$.timestamp' AS fetched_text
FROM json_objects
WHERE topic = 'verdict'
