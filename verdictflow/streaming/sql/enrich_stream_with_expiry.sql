-- uses: waiting_activities
WITH RECURSIVE visits AS MATERIALIZED (
    SELECT src_partition, src_offset, domain, event_ms, cached, cached_ms, verdict,
           row_number() OVER w AS turn, max(record_ms) OVER w AS clock_ms
    FROM waiting_activities
    WHERE route IN ('dest', 'retry')
    WINDOW w AS (PARTITION BY domain ORDER BY src_offset, src_partition)
), entries AS (
    SELECT domain, 0::BIGINT AS turn, cached AS suspect,
           ceil((cached_ms + 3600000) / 1800000)::BIGINT * 1800000 AS expires_ms
    FROM visits
    WHERE visits.turn = 1
    UNION ALL
    SELECT v.domain, min(v.turn), any_value(verdict),
           arg_min(greatest(ceil((event_ms + 3600000) / 1800000), floor(clock_ms / 1800000) + 1),
                   v.turn)::BIGINT * 1800000
    FROM entries e JOIN visits v ON v.domain = e.domain
    WHERE verdict IS NOT NULL AND (clock_ms < expires_ms) IS NOT TRUE
    GROUP BY v.domain
)
SELECT src_partition, src_offset,
       CASE WHEN v.turn = e.turn THEN 'fill' WHEN clock_ms < e.expires_ms THEN 'hit' ELSE 'retry'
       END AS result,
       if(result = 'retry', NULL, e.suspect) AS suspect,
       if(result = 'retry', NULL, e.expires_ms) AS expires_ms
FROM visits v ASOF JOIN entries e ON e.domain = v.domain AND v.turn >= e.turn
UNION ALL
SELECT src_partition, src_offset, route, NULL, NULL
FROM waiting_activities
WHERE route IN ('reject', 'dlq')
