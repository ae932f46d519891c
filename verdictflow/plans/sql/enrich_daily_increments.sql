-- uses: waiting_activities
WITH judged AS (
    SELECT *, route = 'dest'
              AND (cache_hit OR arrival_day > min(arrival_day) OVER (PARTITION BY domain, route)) AS hit
    FROM waiting_activities
)
SELECT arrival_day AS run_day, count(*) AS messages,
       count(*) FILTER (route = 'reject') AS rejects,
       count(*) FILTER (route = 'dlq') AS dead_letters,
       count(*) FILTER (hit) AS cache_hits,
       count(*) FILTER (route = 'dest' AND NOT hit) AS resolved,
       count(*) FILTER (route = 'retry') AS retries,
       count(DISTINCT domain) FILTER (route IN ('dest', 'retry') AND NOT hit) AS lookups,
       ((SELECT count(*) FROM latest_cache)
        + sum(count(DISTINCT domain) FILTER (route = 'dest' AND NOT hit)) OVER (ORDER BY arrival_day)
       )::BIGINT AS cache_size
FROM judged
GROUP BY arrival_day
