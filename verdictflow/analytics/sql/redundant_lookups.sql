-- uses: logged_calls
WITH judged AS (
    SELECT *, called_ms - max(called_ms) FILTER (verdict IS NOT NULL) OVER (
                  PARTITION BY domain ORDER BY called_ms, call_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) < 3600000 AS redundant
    FROM logged_calls
)
SELECT domain, count(*) AS calls, count(*) FILTER (redundant) AS redundant_calls,
       (sum(coalesce(latency_ms, 0)) FILTER (redundant))::BIGINT AS wasted_ms
FROM judged
GROUP BY domain
HAVING redundant_calls > 0
