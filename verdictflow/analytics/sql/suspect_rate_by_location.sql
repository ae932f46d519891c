-- uses: archived_visits
SELECT CASE grouping(state, city, room_number)
           WHEN 0 THEN 'room' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all'
       END AS grain,
       state, city, room_number, count(*) AS activities,
       count(*) FILTER (suspect) AS suspect_activities,
       count(DISTINCT user_id) FILTER (suspect) AS exposed_users,
       suspect_activities / nullif(activities, 0) AS suspect_rate
FROM archived_visits
GROUP BY ROLLUP (state, city, room_number)
