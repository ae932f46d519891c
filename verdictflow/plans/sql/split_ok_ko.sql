-- uses: waiting_activities
SELECT domain, count(*) AS messages, status, if(route = 'dest', 'OK', 'KO') AS lookup_state,
       w.verdict AS suspect
FROM waiting_activities w LEFT JOIN service_verdicts USING (domain)
WHERE NOT cache_hit
GROUP BY ALL
