-- uses: timed_activities, latest_cache
SELECT src_partition, a.src_offset, activity_id, a.domain,
       c.suspect IS NOT NULL AS repaired, coalesce(c.suspect, sent_suspect) AS suspect
FROM timed_activities a LEFT JOIN latest_cache c ON c.domain = if(has_domain, a.domain, NULL)
WHERE topic = 'enriched' AND readable AND NOT sent_complete
