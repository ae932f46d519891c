-- uses: archived_visits, latest_cache
SELECT a.src_partition, a.src_offset, activity_id, domain,
       c.suspect IS NULL AS needs_lookup, c.suspect
FROM archived_visits a LEFT JOIN latest_cache c USING (domain)
WHERE a.suspect IS NULL
