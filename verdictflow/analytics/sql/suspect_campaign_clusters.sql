-- uses: archived_visits
WITH RECURSIVE links AS MATERIALIZED (
    SELECT user_id, domain FROM archived_visits
    WHERE suspect AND user_id IS NOT NULL
    GROUP BY user_id, domain
    HAVING count(*) >= 2
), reach AS (
    SELECT domain, domain AS other FROM links
    UNION
    SELECT r.domain, b.domain
    FROM reach r JOIN links a ON a.domain = r.other JOIN links b ON b.user_id = a.user_id
), members AS (
    SELECT domain, min(other) AS cluster_id FROM reach GROUP BY domain
), clusters AS (
    SELECT cluster_id, count(DISTINCT domain) AS cluster_domains,
           count(DISTINCT user_id) AS cluster_users
    FROM members JOIN links USING (domain)
    GROUP BY cluster_id
)
SELECT domain, cluster_id, cluster_domains, cluster_users FROM members JOIN clusters USING (cluster_id)
