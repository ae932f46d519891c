-- uses: archived_visits
SELECT a.src_partition, a.src_offset, user_id, a.domain, date_ms AS event_ms,
       min(v.record_ms) AS verdict_ms
FROM archived_visits a JOIN verdict_history v ON v.msg_key = a.domain
WHERE v.suspect AND NOT deleted AND v.record_ms > date_ms AND v.record_ms <= date_ms + 3600000
GROUP BY ALL
