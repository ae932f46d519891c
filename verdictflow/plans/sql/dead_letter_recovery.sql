-- uses: timed_activities, archived_cache
WITH dead AS (
    SELECT *, nullif(regexp_extract(message, 'https?://([A-Za-z0-9.-]+)', 1), '') AS recovered_domain
    FROM timed_activities
    WHERE topic = 'history' AND NOT has_domain
)
SELECT d.src_partition, d.src_offset, msg_key, recovered_domain,
       c.suspect IS TRUE AS suspect, c.suspect IS NOT NULL AS lookup_complete
FROM dead d LEFT JOIN archived_cache c ON c.domain = recovered_domain
