-- uses: archived_cache
SELECT domain, suspect, record_ms, 1710460800000 - record_ms AS age_ms, age_ms >= 3600000 AS evicted
FROM archived_cache
