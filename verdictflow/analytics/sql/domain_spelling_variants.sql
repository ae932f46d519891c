-- uses: visited_domains
SELECT normal_domain, count(*) AS spellings, sum(activities)::BIGINT AS activities,
       count(suspect) AS cached_spellings, count(DISTINCT suspect) = 2 AS conflicting,
       if(count(suspect) = 0, 0, coalesce(sum(activities) FILTER (suspect IS NULL), 0))::BIGINT
           AS avoidable_misses
FROM visited_domains
GROUP BY normal_domain
HAVING count(*) >= 2
