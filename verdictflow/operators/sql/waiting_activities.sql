-- Each waiting message with its cached verdict, the service's, and its route under both sets of rules.
-- uses: timed_activities, latest_cache, service_verdicts
SELECT a.*, c.suspect AS cached, c.record_ms AS cached_ms, s.verdict, s.as_is_verdict,
       CASE WHEN event_ms IS NULL THEN 'reject'
            WHEN NOT has_domain THEN 'dlq'
            WHEN cached IS NULL AND verdict IS NULL THEN 'retry'
            ELSE 'dest'
       END AS route,
       CASE WHEN route IN ('reject', 'dlq') THEN route
            WHEN cached IS NULL AND as_is_verdict IS NULL THEN 'retry'
            ELSE 'dest'
       END AS as_is_route,
       CASE WHEN route IN ('dest', 'retry') THEN cached IS NOT NULL END AS cache_hit
FROM timed_activities a
LEFT JOIN latest_cache c USING (domain)
LEFT JOIN service_verdicts s USING (domain)
WHERE topic = 'activity'
