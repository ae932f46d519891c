-- uses: timed_activities, latest_cache, service_verdicts
WITH latest AS (
    SELECT *, if(msg_key IS NULL, 1, count(*) OVER (PARTITION BY msg_key)) AS attempts
    FROM timed_activities
    WHERE topic = 'retry'
    QUALIFY msg_key IS NULL
        OR row_number() OVER (PARTITION BY msg_key ORDER BY src_offset DESC, src_partition DESC) = 1
)
SELECT src_partition, a.src_offset, msg_key, attempts,
       CASE WHEN NOT readable THEN 'reject'
            WHEN NOT has_domain THEN 'dlq'
            WHEN coalesce(c.suspect, verdict) IS NULL THEN 'retry'
            ELSE 'dest'
       END AS route,
       domain,
       if(route = 'dest', coalesce(c.suspect, verdict), NULL) AS suspect
FROM latest a LEFT JOIN latest_cache c USING (domain) LEFT JOIN service_verdicts USING (domain)
