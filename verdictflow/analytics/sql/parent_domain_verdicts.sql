-- uses: visited_domains
SELECT d.domain, p.domain AS parent_domain, p.suspect, activities
FROM visited_domains d
LEFT JOIN archived_cache p ON ends_with(d.domain, '.' || p.domain) AND contains(p.domain, '.')
WHERE d.suspect IS NULL
QUALIFY row_number() OVER (PARTITION BY d.domain ORDER BY length(p.domain) DESC) = 1
