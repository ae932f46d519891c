-- uses: logged_calls
SELECT c.call_id, c.domain, c.called_ms, count(*) AS calls_in_second,
       c.status IS NOT DISTINCT FROM 429 AS throttled
FROM logged_calls c JOIN logged_calls e ON e.called_ms > c.called_ms - 1000 AND e.called_ms <= c.called_ms
WHERE e.called_ms < c.called_ms OR e.call_id <= c.call_id
GROUP BY c.call_id, c.domain, c.called_ms, c.status
HAVING count(*) > 10
