-- uses: visited_domains
SELECT t.domain AS trusted_domain, d.domain, t.users AS trusted_users, d.users, d.suspect
FROM visited_domains t
JOIN visited_domains d ON d.users < t.users AND abs(length(d.domain) - length(t.domain)) <= 1
WHERE t.users >= 10 AND NOT t.suspect AND t.normal_domain <> d.normal_domain
  AND (left(t.domain, 1) = left(d.domain, 1) OR right(t.domain, 1) = right(d.domain, 1)
       OR length(t.domain) = 1)
  AND list_bool_or(list_transform(range(length(t.domain) + 1), lambda n:
          left(t.domain, n) = left(d.domain, n)
          AND substr(t.domain, n + 1 + (length(t.domain) >= length(d.domain))::INT)
            = substr(d.domain, n + 1 + (length(d.domain) >= length(t.domain))::INT)))
