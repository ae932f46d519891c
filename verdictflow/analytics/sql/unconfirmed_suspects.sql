-- uses: archived_cache, logged_calls
WITH latest AS (
    SELECT *, count(*) FILTER (verdict) OVER (PARTITION BY domain) AS confirming
    FROM logged_calls
    WHERE error IS NULL AND status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY called_ms DESC, call_id DESC) = 1
)
SELECT c.domain,
       CASE WHEN call_id IS NULL THEN 'no_answer'
            WHEN verdict THEN 'confirmed'
            WHEN NOT verdict THEN 'contradicted'
            ELSE 'service_error'
       END AS finding,
       status AS last_status, coalesce(confirming, 0) AS confirming_calls,
       (SELECT count(*) FROM activity_history a WHERE a.domain = c.domain) AS activities
FROM archived_cache c LEFT JOIN latest USING (domain)
WHERE c.suspect
