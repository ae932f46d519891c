-- uses: decoded_messages
WITH members AS (
    SELECT record_ms, unnest(json_keys(object)) AS member_name, unnest(json_type(object, '$.*')) AS kind
    FROM decoded_messages
    WHERE topic = 'activity' AND readable
)
SELECT member_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind)
       END AS json_type,
       member_name IN ('ACTIVITYID', 'USERID', 'CN', 'ROOMNUMBER', 'EMAIL', 'IP', 'DOMAIN',
                       'LOCATION', 'MESSAGE', 'DATE', 'ACTION') AS in_schema,
       count(*) AS messages, min(record_ms) AS first_ms, max(record_ms) AS last_ms
FROM members
GROUP BY ALL
