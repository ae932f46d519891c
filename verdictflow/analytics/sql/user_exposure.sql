-- uses: archived_visits
WITH counted AS (
    SELECT * FROM archived_visits
    WHERE user_id IS NOT NULL
    QUALIFY activity_id IS NULL
        OR row_number() OVER (PARTITION BY activity_id ORDER BY src_offset, src_partition) = 1
)
SELECT user_id, last(email ORDER BY src_offset, src_partition) FILTER (email <> '') AS email,
       count(*) AS activities, count(*) FILTER (suspect) AS suspect_activities,
       count(*) FILTER (suspect IS NULL) AS unknown_activities,
       count(DISTINCT domain) FILTER (suspect) AS suspect_domains,
       suspect_activities / activities AS suspect_share,
       max(date_ms) FILTER (suspect) AS last_suspect_ms
FROM counted
GROUP BY user_id
