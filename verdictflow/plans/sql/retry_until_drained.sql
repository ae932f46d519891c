-- uses: timed_activities, logged_calls
WITH turns AS (
    SELECT *, row_number() OVER (PARTITION BY domain ORDER BY called_ms, call_id) AS turn
    FROM logged_calls
), successes AS (
    SELECT domain, min(turn) AS first_turn, arg_min(verdict, turn) AS suspect
    FROM turns
    WHERE turn <= 5 AND verdict IS NOT NULL
    GROUP BY domain
)
SELECT src_partition, src_offset, domain, suspect IS NOT NULL AS resolved,
       coalesce(first_turn, 5)::INT AS rounds, suspect
FROM timed_activities LEFT JOIN successes USING (domain)
WHERE topic = 'retry' AND has_domain
