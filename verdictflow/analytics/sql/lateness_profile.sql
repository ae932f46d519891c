-- uses: timed_activities
WITH days AS (
    SELECT src_partition, arrival_day, count(*) AS activities,
           count(*) FILTER (date_ms < partition_ms) AS out_of_order,
           list_sort(list(record_ms - date_ms)) AS delays
    FROM timed_activities
    WHERE topic = 'history' AND date_ms IS NOT NULL
    GROUP BY src_partition, arrival_day
)
SELECT * EXCLUDE (delays), delays[(50 * activities + 99) // 100] AS p50_delay_ms,
       delays[(99 * activities + 99) // 100] AS p99_delay_ms, delays[activities] AS max_delay_ms
FROM days
