-- uses: archived_visits
WITH gaps AS (
    SELECT *, date_ms - lag(date_ms) OVER (PARTITION BY user_id, domain ORDER BY date_ms) AS gap
    FROM (SELECT DISTINCT user_id, domain, suspect, date_ms FROM archived_visits
          WHERE user_id IS NOT NULL AND date_ms IS NOT NULL)
), pairs AS (
    SELECT user_id, domain, suspect, count(*) AS contacts,
           list(gap ORDER BY gap) FILTER (gap IS NOT NULL) AS sorted, sorted[contacts // 2] AS period_ms
    FROM gaps
    GROUP BY user_id, domain, suspect
)
SELECT user_id, domain, contacts, period_ms,
       len(list_filter(sorted, lambda g: 10 * abs(g - period_ms) <= period_ms)) AS steady_gaps, suspect
FROM pairs
WHERE contacts >= 8 AND 2 * steady_gaps >= contacts - 1
