-- uses: archived_visits, service_verdicts
WITH named AS (
    SELECT domain, list_distinct(list_transform(
               list_filter(json_extract(if(verdict, body, NULL), '$.matches[*].threatType'),
                           lambda t: json_type(t) = 'VARCHAR'),
               lambda t: t ->> '$')) AS types
    FROM service_verdicts
    WHERE verdict
), threats AS (
    SELECT domain, unnest(if(len(types) > 0, types, ['UNKNOWN'])) AS threat_type FROM named
)
SELECT threat_type,
       coalesce(translate(action, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'none')
           AS action,
       count(*) AS activities, count(DISTINCT domain) AS domains, count(DISTINCT user_id) AS users
FROM archived_visits JOIN threats USING (domain)
GROUP BY ALL
