-- uses: timed_activities
WITH checked AS (
    SELECT arrival_day,
           activity_id IS NULL AS no_activity_id,
           user_id IS NULL AS no_user_id,
           date_text IS NULL AS no_date,
           NOT has_location AS no_location,
           NOT has_domain AS blank_domain,
           date_text IS NOT NULL AND date_ms IS NULL AS invalid_date,
           has_location AND (abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE AS bad_coordinates,
           activity_id IS NOT NULL
               AND row_number() OVER (PARTITION BY activity_id ORDER BY src_offset, src_partition) > 1
               AS repeated_id
    FROM timed_activities
    WHERE topic = 'history'
)
SELECT arrival_day, check_name, count(*) AS activities, count(*) FILTER (failed) AS failing,
       failing / activities AS failing_share
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (arrival_day)) INTO NAME check_name VALUE failed)
GROUP BY arrival_day, check_name
