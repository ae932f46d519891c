-- uses: timed_activities
WITH failed AS (
    SELECT domain, has_domain, count(*) OVER w AS n, min(record_ms) OVER w AS since_ms,
           EXISTS (FROM timed_activities e
                   WHERE e.topic = 'enriched' AND e.activity_id = r.activity_id) AS delivered
    FROM timed_activities r
    WHERE topic = 'retry' AND activity_id IS NOT NULL
    WINDOW w AS (PARTITION BY activity_id)
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY src_offset DESC, src_partition DESC) = 1
)
SELECT domain, sum(n)::BIGINT AS retry_rows, count(*) FILTER (delivered) AS recovered,
       count(*) FILTER (NOT delivered) AS waiting,
       min(since_ms) FILTER (NOT delivered) AS oldest_waiting_ms
FROM failed
WHERE has_domain
GROUP BY domain
