-- uses: waiting_activities
WITH ruled AS (
    SELECT *, route IN ('dest', 'retry') AS asked,
           coalesce(translate(action, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                    IN ('login', 'upload'), false) AS guarded,
           cached IS NOT NULL AND (cached OR NOT guarded) AS accepted,
           if(accepted, cached, verdict) AS used
    FROM waiting_activities
)
SELECT src_partition, src_offset, if(asked, if(used IS NULL, 'retry', 'dest'), ruled.route) AS route,
       if(asked, used, NULL) AS suspect, ruled.cache_hit AS cached, if(asked, accepted, NULL) AS cache_hit
FROM ruled
