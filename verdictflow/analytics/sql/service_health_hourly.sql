-- uses: logged_calls
WITH judged AS (
    SELECT *, CASE WHEN verdict IS NOT NULL THEN NULL
                   WHEN error IS NOT NULL OR status IS NULL THEN 'broken'
                   WHEN status = 429 THEN 'throttled'
                   WHEN status NOT BETWEEN 200 AND 299 THEN 'http_error'
                   ELSE 'bad_body'
              END AS failure
    FROM logged_calls
)
SELECT floor(called_ms / 3600000)::BIGINT * 3600000 AS hour_ms, count(*) AS calls,
       count(DISTINCT domain) AS domains,
       count(*) FILTER (failure = 'broken') AS broken,
       count(*) FILTER (failure = 'throttled') AS throttled,
       count(*) FILTER (failure = 'http_error') AS http_errors,
       count(*) FILTER (failure = 'bad_body') AS bad_bodies,
       count(failure) / count(*) AS failure_rate,
       avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms
FROM judged
GROUP BY hour_ms
