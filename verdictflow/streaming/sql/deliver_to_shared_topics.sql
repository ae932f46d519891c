-- uses: waiting_activities, decoded_messages, ingest_verdicts, latest_cache, service_verdicts
WITH changed AS (
    SELECT domain,
           CASE WHEN error IS NULL AND status BETWEEN 200 AND 299
                     AND json_valid(body) AND regexp_matches(body, '^\s*\{')
                THEN len(json_keys(body)) > 0
           END AS verdict
    FROM reply_changes
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY from_ms DESC, change_id DESC) = 1
), latest AS (
    FROM changed UNION ALL SELECT domain, verdict FROM service_verdicts ANTI JOIN changed USING (domain)
), fetched AS (
    SELECT DISTINCT domain, verdict FROM waiting_activities WHERE route = 'dest' AND cached IS NULL
), retry AS (
    SELECT msg_key, activity_id, domain FROM decoded_messages WHERE topic = 'retry' AND readable
    UNION ALL SELECT activity_id, activity_id, domain FROM waiting_activities WHERE route = 'retry'
), retried AS (
    SELECT retry.*, known.verdict AS cached, coalesce(known.verdict, latest.verdict) AS flag,
           CASE WHEN NOT coalesce(regexp_matches(retry.domain, '[^\x00-\x20]'), false) THEN 'dlq'
                WHEN flag IS NULL THEN 'retry_next'
                ELSE 'dest'
           END AS route
    FROM retry
    LEFT JOIN (FROM fetched UNION ALL SELECT domain, suspect FROM latest_cache) known USING (domain)
    LEFT JOIN latest USING (domain)
), sent AS (
    SELECT route, msg_key, activity_id, domain, flag FROM retried
    UNION ALL SELECT route, msg_key, activity_id, domain, coalesce(cached, verdict)
              FROM waiting_activities WHERE route IN ('dest', 'dlq')
), held (topic, msg_key, domain, suspect) AS (
    SELECT route, if(route = 'dlq', msg_key, activity_id), domain, if(route = 'dest', flag, NULL) FROM sent
    UNION ALL SELECT 'dest', msg_key, domain, sent_suspect FROM decoded_messages WHERE topic = 'enriched' AND readable
    UNION ALL SELECT 'retry', msg_key, domain, NULL FROM retry
    UNION ALL SELECT 'lookup', msg_key, domain, suspect FROM ingest_verdicts WHERE kind = 'verdict'
    UNION ALL SELECT 'lookup', domain, domain, verdict FROM fetched
    UNION ALL SELECT DISTINCT 'lookup', domain, domain, flag FROM retried WHERE route = 'dest' AND cached IS NULL
)
SELECT topic, msg_key, domain, suspect, count(*) AS messages FROM held GROUP BY ALL
