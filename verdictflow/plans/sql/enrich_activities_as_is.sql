-- uses: waiting_activities
SELECT src_partition, src_offset, as_is_route AS route,
       if(as_is_route IN ('dest', 'retry'), activity_id, msg_key) AS out_key,
       if(as_is_route = 'reject', NULL, domain) AS domain,
       event_ms,
       if(as_is_route = 'dest', coalesce(cached, false), NULL) AS suspect,
       if(as_is_route = 'dest', cache_hit, NULL) AS lookup_complete,
       if(as_is_route = 'dest' AND NOT cache_hit, as_is_verdict, NULL) AS written_suspect
FROM waiting_activities
