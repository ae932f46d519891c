-- Archived activities that name a domain, with that domain's current verdict or null.
-- uses: timed_activities, archived_cache
SELECT a.*, c.suspect
FROM timed_activities a LEFT JOIN archived_cache c USING (domain)
WHERE topic = 'history' AND has_domain
