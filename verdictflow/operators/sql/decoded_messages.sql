-- The activity inside each message of the activity, retry and enriched topics.
-- uses: json_objects
WITH inner_activity AS (
    SELECT *, if(topic = 'enriched', json_extract(object, '$.ACTIVITY'), object::JSON) AS activity
    FROM json_objects
    WHERE topic <> 'verdict'
), checked AS (
    SELECT *,
           object IS NOT NULL
           AND coalesce(json_type(activity), 'NULL') IN ('OBJECT', 'NULL')
           AND coalesce(json_type(activity, '$.LOCATION'), 'NULL') IN ('OBJECT', 'NULL')
           AND try_cast(coalesce(activity ->> '$.LOCATION.LATITUDE', '0') AS DOUBLE) IS NOT NULL
           AND try_cast(coalesce(activity ->> '$.LOCATION.LONGITUDE', '0') AS DOUBLE) IS NOT NULL
           AS readable
    FROM inner_activity
), kept AS (
    SELECT *, if(readable, activity, NULL) AS a, json_type(a, '$.LOCATION') = 'OBJECT' AS located
    FROM checked
)
SELECT topic, src_partition, src_offset, record_ms, msg_key, readable, object,
       a ->> '$.ACTIVITYID' AS activity_id,
       a ->> '$.USERID' AS user_id,
       a ->> '$.CN' AS common_name,
       a ->> '$.ROOMNUMBER' AS room_number,
       a ->> '$.EMAIL' AS email,
       a ->> '$.IP' AS ip,
       a ->> '$.DOMAIN' AS domain,
       a ->> '$.LOCATION.CITY' AS city,
       a ->> '$.LOCATION.STATE' AS state,
       if(located, coalesce(a ->> '$.LOCATION.LATITUDE', '0')::DOUBLE, NULL) AS latitude,
       if(located, coalesce(a ->> '$.LOCATION.LONGITUDE', '0')::DOUBLE, NULL) AS longitude,
       a ->> '$.MESSAGE' AS message,
       a ->> '$.DATE' AS date_text,
       a ->> '$.ACTION' AS action,
       coalesce((object ->> '$.SUSPECT') = 'true', false) AS sent_suspect,
       coalesce((object ->> '$.lookup_complete') = 'true', false) AS sent_complete
FROM kept
