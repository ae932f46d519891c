-- Every raw message, with its value as "object" if that is one JSON object. Names may lack quotes.
WITH raw AS (
    SELECT 'activity' AS topic, * FROM activity_messages
    UNION ALL BY NAME SELECT 'retry' AS topic, * FROM retry_messages
    UNION ALL BY NAME SELECT 'enriched' AS topic, * FROM enriched_messages
    UNION ALL BY NAME SELECT 'verdict' AS topic, * FROM verdict_messages
), quoted AS (
    SELECT *, CASE WHEN json_valid(value) THEN value
                   ELSE regexp_replace(value, '([{,]\s*)([A-Za-z_]\w*)(\s*:)', '\1"\2"\3', 'g')
              END AS text
    FROM raw
)
SELECT * EXCLUDE (text),
       CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS object
FROM quoted
