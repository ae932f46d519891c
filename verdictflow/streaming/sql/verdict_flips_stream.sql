-- uses: ingest_verdicts
WITH flips AS (
    SELECT src_partition, src_offset, msg_key AS domain, suspect, record_ms,
           lag(record_ms) OVER w AS previous_ms
    FROM ingest_verdicts
    WHERE kind = 'verdict' AND msg_key IS NOT NULL
    WINDOW w AS (PARTITION BY msg_key ORDER BY src_offset, src_partition)
    QUALIFY suspect <> lag(suspect) OVER w
)
SELECT *, row_number() OVER (PARTITION BY domain ORDER BY src_offset, src_partition) AS flip_no
FROM flips
