-- uses: archived_visits, verdicts_in_force
SELECT a.src_partition, a.src_offset, a.domain, event_ms,
       v.suspect IS TRUE AS suspect, v.suspect IS NOT NULL AS lookup_complete,
       v.src_offset AS verdict_offset
FROM archived_visits a
LEFT JOIN verdicts_in_force v ON v.domain = a.domain AND from_ms <= event_ms AND event_ms < to_ms
WHERE event_ms IS NOT NULL
