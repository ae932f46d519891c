-- uses: archived_visits, verdicts_in_force
SELECT a.src_partition, a.src_offset, a.domain, a.record_ms,
       v.suspect IS TRUE AS suspect, v.suspect IS NOT NULL AS lookup_complete
FROM archived_visits a
LEFT JOIN verdicts_in_force v ON v.domain = a.domain AND from_ms <= a.record_ms AND a.record_ms < to_ms
