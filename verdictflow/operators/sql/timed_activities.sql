-- Archived and decoded activities with their valid date, their event time and whether they name a domain.
-- uses: decoded_messages
WITH activities AS (
    SELECT 'history' AS topic, true AS readable, * EXCLUDE (location), location.*,
           location IS NOT NULL AS has_location
    FROM activity_history
    UNION ALL BY NAME SELECT * FROM decoded_messages
), split AS (
    SELECT *, regexp_extract(
        date_text,
        '^(\d{4}-\d\d-\d\d)T([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d{1,9}))?(?:Z|([+-])(\d\d):([0-5]\d))$',
        ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) AS p
    FROM activities
), computed AS (
    SELECT *,
        coalesce(try_cast(p.zone_h AS BIGINT) * 60 + try_cast(p.zone_m AS BIGINT), 0) AS zone_minutes,
        (try_cast(p.day AS DATE) - DATE '1970-01-01') * 86400000
            + try_cast(p.h AS BIGINT) * 3600000 + try_cast(p.m AS BIGINT) * 60000
            + try_cast(p.s AS BIGINT) * 1000 + left(p.fraction || '000', 3)::BIGINT
            - if(p.sign = '-', -1, 1) * zone_minutes * 60000 AS instant
    FROM split
), dated AS (
    SELECT * EXCLUDE (p, zone_minutes, instant),
           if(instant >= 0 AND zone_minutes <= 18 * 60, instant, NULL) AS date_ms
    FROM computed
)
SELECT *,
       max(date_ms) OVER (PARTITION BY topic, src_partition ORDER BY src_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS partition_ms,
       if(readable AND date_text IS NULL, partition_ms, date_ms) AS event_ms,
       coalesce(regexp_matches(domain, '[^\x00-\x20]'), false) AS has_domain,
       DATE '1970-01-01' + floor(record_ms / 86400000)::INT AS arrival_day
FROM dated
