-- uses: waiting_activities
SELECT user_id, date_ms // 600000 * 600000 AS window_ms, count(DISTINCT domain) AS domains,
       count(*) AS activities, min(date_ms) AS first_ms
FROM waiting_activities
WHERE date_ms IS NOT NULL AND user_id IS NOT NULL AND has_domain AND cached
GROUP BY user_id, window_ms
HAVING domains >= 2
