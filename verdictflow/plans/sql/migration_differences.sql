-- uses: waiting_activities
SELECT domain, count(*) AS messages, status,
       if(w.as_is_verdict, 'suspect', 'clean') AS as_is_outcome,
       CASE w.verdict WHEN true THEN 'suspect' WHEN false THEN 'clean' ELSE 'failed'
       END AS corrected_outcome,
       CASE w.verdict WHEN true THEN 'lost_verdict' WHEN false THEN 'false_alarm' ELSE 'cached_error'
       END AS difference
FROM waiting_activities w JOIN service_verdicts USING (domain)
WHERE NOT cache_hit AND (route <> as_is_route OR w.as_is_verdict)
GROUP BY ALL
