-- uses: archived_visits, verdicts_in_force
WITH RECURSIVE ttls AS (
    SELECT unnest([1800000, 3600000, 21600000, 86400000, 259200000])::BIGINT AS ttl_ms
), visits AS MATERIALIZED (
    SELECT a.domain, date_ms, coalesce(v.suspect::VARCHAR, 'none') AS truth
    FROM archived_visits a
    LEFT JOIN verdicts_in_force v ON v.domain = a.domain AND from_ms <= date_ms AND date_ms < to_ms
    WHERE date_ms IS NOT NULL
), fills AS (
    SELECT ttl_ms, domain, min(date_ms) AS date_ms, arg_min(truth, date_ms) AS truth
    FROM visits, ttls
    GROUP BY ttl_ms, domain
    UNION ALL
    SELECT ttl_ms, v.domain, min(v.date_ms), arg_min(v.truth, v.date_ms)
    FROM fills f JOIN visits v ON v.domain = f.domain
    WHERE v.date_ms >= (f.date_ms + ttl_ms + 1799999) // 1800000 * 1800000
    GROUP BY ttl_ms, v.domain
), served AS (
    SELECT v.ttl_ms, v.truth <> f.truth AS stale
    FROM (SELECT * FROM visits, ttls) v
    ASOF JOIN fills f ON f.ttl_ms = v.ttl_ms AND f.domain = v.domain AND v.date_ms >= f.date_ms
)
SELECT ttl_ms, coalesce(calls, 0) AS lookups, coalesce(traffic - calls, 0) AS hits,
       (traffic - calls) / traffic AS hit_rate, coalesce(stale, 0) AS stale_hits
FROM ttls
LEFT JOIN (SELECT ttl_ms, count(*) AS calls FROM fills GROUP BY ttl_ms) USING (ttl_ms)
LEFT JOIN (SELECT ttl_ms, count(*) AS traffic, count(*) FILTER (stale) AS stale
           FROM served GROUP BY ttl_ms) USING (ttl_ms)
