-- uses: archived_visits
WITH steps AS (
    SELECT user_id, domain, suspect, date_ms, row_number() OVER w AS step,
           date_ms - lag(date_ms) OVER w >= 1800000 AS paused
    FROM archived_visits
    WHERE user_id IS NOT NULL AND date_ms IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY date_ms, src_offset, src_partition)
), sessions AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY user_id ORDER BY step) AS session_no FROM steps
)
SELECT user_id, min(date_ms) AS start_ms, max(date_ms) AS end_ms, count(*) AS activities,
       count(*) FILTER (suspect) AS suspect_activities,
       arg_min(domain, step) FILTER (suspect) AS first_suspect_domain,
       max(step) - min(step) FILTER (suspect) AS activities_after
FROM sessions
GROUP BY user_id, session_no
HAVING suspect_activities > 0
