-- The current verdicts of the raw changelog.
-- uses: ingest_verdicts
SELECT msg_key AS domain, suspect, fetched_text, record_ms, src_offset
FROM ingest_verdicts
WHERE msg_key IS NOT NULL AND kind <> 'unreadable'
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY src_offset DESC, src_partition DESC) = 1
    AND kind = 'verdict'
