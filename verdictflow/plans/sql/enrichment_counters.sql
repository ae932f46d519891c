-- uses: waiting_activities
SELECT 'corrected' AS rule_set, count(*) AS messages,
       count(*) FILTER (route = 'reject') AS rejects,
       count(*) FILTER (route = 'dlq') AS dead_letters,
       count(*) FILTER (NOT cache_hit) AS cache_misses,
       count(*) FILTER (route = 'retry') AS retries,
       count(*) FILTER (route = 'dest') AS processed
FROM waiting_activities
UNION ALL
SELECT 'as_is', count(*),
       count(*) FILTER (as_is_route = 'reject'),
       count(*) FILTER (as_is_route = 'dlq'),
       count(*) FILTER (NOT cache_hit),
       count(*) FILTER (as_is_route = 'retry'),
       count(*) FILTER (as_is_route = 'dest')
FROM waiting_activities
