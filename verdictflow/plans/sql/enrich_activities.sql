-- uses: waiting_activities
SELECT src_partition, src_offset, route,
       if(route IN ('dest', 'retry'), activity_id, msg_key) AS out_key,
       if(route = 'reject', NULL, domain) AS domain,
       event_ms,
       if(route = 'dest', coalesce(cached, verdict), NULL) AS suspect,
       if(route = 'dest', true, NULL) AS lookup_complete,
       cache_hit
FROM waiting_activities
