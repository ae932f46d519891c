-- uses: archived_visits
WITH legs AS (
    SELECT src_partition, src_offset, user_id, date_ms AS event_ms,
           date_ms - lag(date_ms) OVER w AS gap_ms,
           2 * 6371 * asin(least(1, sqrt(
               sin(radians(latitude - lag(latitude) OVER w) / 2) ** 2
               + cos(radians(latitude)) * cos(radians(lag(latitude) OVER w))
               * sin(radians(longitude - lag(longitude) OVER w) / 2) ** 2))) AS distance_km
    FROM timed_activities
    WHERE topic = 'history' AND user_id IS NOT NULL AND date_ms IS NOT NULL
      AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
    WINDOW w AS (PARTITION BY user_id ORDER BY date_ms, src_offset, src_partition)
)
SELECT *, EXISTS (FROM archived_visits v
                  WHERE v.user_id = legs.user_id AND v.suspect
                    AND v.date_ms BETWEEN legs.event_ms - 86400000 AND legs.event_ms) AS after_suspect
FROM legs
WHERE distance_km > 500 AND distance_km > 1000 * gap_ms / 3600000
