-- uses: decoded_messages
SELECT (floor(record_ms / 60000)::BIGINT - back) * 60000 AS window_ms, count(*) AS messages,
       count(*) FILTER (sent_suspect) AS suspect_messages, count(*) / 300 AS per_second
FROM (SELECT *, unnest(range(5)) AS back FROM decoded_messages WHERE topic = 'enriched' AND readable)
GROUP BY window_ms
