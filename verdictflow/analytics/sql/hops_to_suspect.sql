-- uses: user_moves
WITH RECURSIVE links AS MATERIALIZED (
    SELECT origin, target FROM user_moves GROUP BY origin, target HAVING count(DISTINCT user_id) >= 2
), reached(domain, hops, nearest_suspect) USING KEY (domain) AS (
    SELECT domain, 0, domain FROM archived_cache WHERE suspect
    UNION ALL
    SELECT origin, min(hops) + 1, min(nearest_suspect)
    FROM reached JOIN links ON target = domain
    WHERE origin NOT IN (SELECT domain FROM recurring.reached)
    GROUP BY origin
)
SELECT * FROM reached WHERE hops > 0
