-- uses: archived_visits, service_verdicts
WITH RECURSIVE visits AS MATERIALIZED (
    SELECT src_partition, src_offset, domain, event_ms, verdict,
           row_number() OVER (PARTITION BY domain ORDER BY event_ms, src_offset, src_partition) AS turn,
           (event_ms + 3600000 + 1799999) // 1800000 * 1800000 AS due_ms
    FROM archived_visits LEFT JOIN service_verdicts USING (domain)
    WHERE event_ms IS NOT NULL
), fills AS (
    SELECT domain, turn, due_ms FROM visits WHERE turn = 1 AND verdict IS NOT NULL
    UNION ALL
    SELECT v.domain, min(v.turn), min(v.due_ms)
    FROM fills f JOIN visits v ON v.domain = f.domain AND v.event_ms >= f.due_ms
    GROUP BY v.domain
)
SELECT src_partition, src_offset, v.domain, event_ms,
       CASE WHEN verdict IS NULL THEN 'failed' WHEN v.turn = f.turn THEN 'fill' ELSE 'hit' END AS result,
       verdict AS suspect, f.due_ms AS expires_ms
FROM visits v LEFT JOIN fills f ON f.domain = v.domain AND f.turn <= v.turn AND v.event_ms < f.due_ms
