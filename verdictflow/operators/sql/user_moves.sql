-- Neighbouring visits of one user to different domains, at most five minutes apart.
-- uses: archived_visits
SELECT user_id, lag(domain) OVER w AS origin, lag(suspect) OVER w IS TRUE AS origin_suspect,
       domain AS target, suspect IS TRUE AS target_suspect
FROM archived_visits
WHERE user_id IS NOT NULL AND date_ms IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY date_ms, src_offset, src_partition)
QUALIFY date_ms - lag(date_ms) OVER w <= 300000 AND origin <> target
