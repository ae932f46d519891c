-- uses: visited_domains, service_verdicts
SELECT d.domain, activities AS misses, status, body,
       s.domain IS NULL OR error IS NOT NULL AS broke_off,
       CASE verdict WHEN true THEN 'suspect' WHEN false THEN 'clean' ELSE 'failed' END AS outcome
FROM visited_domains d LEFT JOIN service_verdicts s ON s.domain = d.domain
WHERE d.suspect IS NULL
