-- uses: visited_domains
WITH members AS (
    SELECT DISTINCT domain, user_id, users, d.suspect IS TRUE AS flagged
    FROM archived_visits JOIN visited_domains d USING (domain)
    WHERE user_id IS NOT NULL AND users >= 3
)
SELECT s.domain AS suspect_domain, o.domain, count(*) AS shared_users,
       count(*) / (s.users + o.users - count(*)) AS similarity
FROM members s JOIN members o USING (user_id)
WHERE s.flagged AND NOT o.flagged
GROUP BY s.domain, o.domain, s.users, o.users
HAVING similarity >= 0.5
