-- uses: archived_visits
SELECT src_partition, src_offset, activity_id, domain,
       v.suspect IS TRUE AS suspect, v.suspect IS NOT NULL AS lookup_complete
FROM archived_visits v
