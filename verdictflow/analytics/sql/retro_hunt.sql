-- uses: archived_visits, verdicts_in_force
SELECT a.domain, user_id, count(v.suspect) AS while_clean, count(*) - count(v.suspect) AS while_unknown,
       min(date_ms) AS first_ms, max(date_ms) AS last_ms
FROM archived_visits a
LEFT JOIN verdicts_in_force v ON v.domain = a.domain AND from_ms <= date_ms AND date_ms < to_ms
WHERE a.suspect AND user_id IS NOT NULL AND date_ms IS NOT NULL AND v.suspect IS NOT TRUE
GROUP BY a.domain, user_id
