-- uses: archived_visits, verdicts_in_force
WITH met AS (
    SELECT date_ms, ceil((v.record_ms + 3600000) / 1800000) * 1800000 AS expires_ms
    FROM archived_visits a
    LEFT JOIN verdicts_in_force v ON v.domain = a.domain AND from_ms <= date_ms AND date_ms < to_ms
    WHERE date_ms IS NOT NULL
)
SELECT date_ms // 3600000 * 3600000 AS hour_ms, count(*) AS activities,
       count(*) FILTER (date_ms < expires_ms) AS hits,
       count(*) FILTER (date_ms >= expires_ms) AS expired_misses,
       count(*) FILTER (expires_ms IS NULL) AS unknown_misses,
       hits / activities AS hit_rate
FROM met
GROUP BY hour_ms
