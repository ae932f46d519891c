-- uses: visited_domains
SELECT domain, if(c.suspect IS NULL, 'unknown', 'expired') AS reason, activities,
       row_number() OVER w AS queue_place, (row_number() OVER w - 1) // 10 AS send_second,
       sum(activities) OVER w / sum(activities) OVER () AS covered_share
FROM visited_domains LEFT JOIN archived_cache c USING (domain)
WHERE c.suspect IS NULL OR 1710460800000 - record_ms >= 3600000
WINDOW w AS (ORDER BY activities DESC, domain)
