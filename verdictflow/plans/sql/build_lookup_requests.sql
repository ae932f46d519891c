-- uses: visited_domains
WITH escaped AS (
    SELECT domain, array_to_string(list_transform(string_split(domain, ''), lambda c:
               CASE WHEN c IN ('"', '\') THEN '\' || c
                    WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || 'btn_fr'[unicode(c) - 7]
                    WHEN unicode(c) < 32 THEN printf('\u%04X', unicode(c))
                    ELSE c
               END), '') AS text
    FROM visited_domains
    WHERE suspect IS NULL
)
SELECT template_name, domain,
       replace(replace(replace(template_text, chr(13), ''), chr(10), ''), '%DOMAIN%', text) AS request_body
FROM escaped, request_templates
