-- uses: archived_cache
WITH earlier AS (
    SELECT msg_key AS domain, coalesce(suspect, false) AS suspect, src_offset, src_partition
    FROM verdict_history
    WHERE msg_key IS NOT NULL AND record_ms < 1710115200000
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY src_offset DESC, src_partition DESC) = 1
        AND NOT deleted
)
SELECT domain, e.suspect AS old_suspect, c.suspect AS new_suspect, c.src_offset AS new_offset,
       CASE WHEN e.suspect IS NULL THEN 'inserted'
            WHEN c.suspect IS NULL THEN 'deleted'
            WHEN e.src_offset = c.src_offset AND e.src_partition = c.src_partition THEN 'unchanged'
            ELSE 'updated'
       END AS change_kind
FROM earlier e FULL JOIN archived_cache c USING (domain)
