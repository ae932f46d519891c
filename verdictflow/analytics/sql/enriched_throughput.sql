-- uses: decoded_messages
SELECT floor(record_ms / 60000)::BIGINT * 60000 AS window_ms, count(*) AS messages,
       count(*) FILTER (NOT sent_complete) AS incomplete, count(*) / 60 AS per_second
FROM decoded_messages
WHERE topic = 'enriched' AND readable
GROUP BY window_ms
