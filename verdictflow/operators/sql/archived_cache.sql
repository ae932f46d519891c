-- The current verdicts of the typed changelog.
SELECT msg_key AS domain, coalesce(suspect, false) AS suspect, record_ms, src_offset, src_partition
FROM verdict_history
WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY src_offset DESC, src_partition DESC) = 1
    AND NOT deleted
