-- uses: ingest_verdicts
SELECT msg_key, src_partition, src_offset, record_ms, kind = 'delete' AS deleted, suspect
FROM ingest_verdicts
WHERE msg_key IS NOT NULL AND kind <> 'unreadable'
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY src_offset DESC, src_partition DESC) = 1
