-- uses: waiting_activities
SELECT domain, count(*) AS messages, max(event_ms) AS last_event_ms
FROM waiting_activities
WHERE route IN ('dest', 'retry')
GROUP BY domain
