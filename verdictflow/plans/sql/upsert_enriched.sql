-- uses: ingest_enriched
SELECT activity_id, user_id, domain, suspect, lookup_complete, src_offset,
       count(*) OVER (PARTITION BY activity_id) AS deliveries
FROM ingest_enriched
WHERE activity_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY src_offset DESC, src_partition DESC) = 1
