-- uses: waiting_activities
SELECT src_partition, src_offset, domain, if(cache_hit, 'hit', 'miss') AS result, cached AS suspect
FROM waiting_activities
WHERE route IN ('dest', 'retry')
