-- uses: timed_activities
SELECT domain, count(*) AS activities, min(date_ms) AS first_ms, max(date_ms) AS last_ms,
       first(user_id ORDER BY date_ms, user_id NULLS LAST) AS first_user,
       bool_and(topic = 'activity') AS is_new
FROM timed_activities
WHERE topic IN ('history', 'activity') AND has_domain AND date_ms IS NOT NULL
GROUP BY domain
