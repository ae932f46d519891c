-- uses: user_moves
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY origin, target) AS times
    FROM user_moves
    WHERE NOT origin_suspect
)
SELECT origin AS domain, count(*) AS moves, count(*) FILTER (target_suspect) AS suspect_moves,
       suspect_moves / moves AS suspect_share,
       count(DISTINCT user_id) FILTER (target_suspect) AS users,
       first(target ORDER BY times DESC, target) FILTER (target_suspect) AS top_target
FROM counted
GROUP BY origin
HAVING suspect_moves > 0
