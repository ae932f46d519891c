-- Recorded replies and distinct logged calls, with their verdict under both sets of rules.
SELECT *,
       CASE WHEN error IS NULL AND status BETWEEN 200 AND 299
                 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
            THEN len(json_keys(body)) > 0
       END AS verdict,
       CASE WHEN error IS NULL AND status IS NOT NULL
            THEN NOT coalesce(status BETWEEN 200 AND 299 AND starts_with(body, '{}'), false)
       END AS as_is_verdict
FROM (SELECT * FROM service_replies UNION ALL BY NAME SELECT DISTINCT * FROM lookup_calls)
