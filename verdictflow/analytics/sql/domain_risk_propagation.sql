-- uses: archived_visits
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT DISTINCT user_id, domain, suspect FROM archived_visits WHERE user_id IS NOT NULL
), risks AS (
    SELECT 0 AS step, domain, suspect, count(*) AS users, coalesce(suspect::DOUBLE, 0) AS risk
    FROM pairs
    GROUP BY domain, suspect
    UNION ALL
    SELECT step + 1, domain, suspect, count(*), coalesce(suspect::DOUBLE, avg(user_risk))
    FROM (SELECT step, user_id, avg(risk) AS user_risk
          FROM risks JOIN pairs USING (domain)
          WHERE step < 10
          GROUP BY step, user_id)
    JOIN pairs USING (user_id)
    GROUP BY step, domain, suspect
)
SELECT domain, users, risk FROM risks WHERE step = 10 AND suspect IS NULL
