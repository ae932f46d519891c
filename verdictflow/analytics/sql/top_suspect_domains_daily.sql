-- uses: archived_visits
WITH visits AS (
    SELECT domain, user_id, DATE '1970-01-01' + (date_ms // 86400000)::INT AS event_day,
           min(event_day) OVER (PARTITION BY domain, user_id) AS first_day
    FROM archived_visits
    WHERE suspect AND date_ms IS NOT NULL
), daily AS (
    SELECT event_day, domain, count(DISTINCT user_id) AS users,
           count(DISTINCT user_id) FILTER (event_day = first_day) AS new_users, count(*) AS activities
    FROM visits
    GROUP BY event_day, domain
)
SELECT event_day,
       row_number() OVER (PARTITION BY event_day ORDER BY users DESC, activities DESC, domain)::INT AS place,
       domain, users, new_users, activities
FROM daily
QUALIFY place <= 10
