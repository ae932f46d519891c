-- uses: logged_calls
WITH bad_slots AS (
    SELECT floor(called_ms / 600000)::BIGINT AS slot
    FROM logged_calls
    GROUP BY slot
    HAVING 2 * count(*) FILTER (verdict IS NULL) > count(*)
), runs AS (
    SELECT min(slot) * 600000 AS start_ms, (max(slot) + 1) * 600000 AS end_ms
    FROM (SELECT slot, slot - row_number() OVER (ORDER BY slot) AS run FROM bad_slots)
    GROUP BY run
)
SELECT start_ms, end_ms, count(*) AS calls, count(*) FILTER (verdict IS NULL) AS failed_calls,
       count(DISTINCT domain) FILTER (verdict IS NULL) AS failed_domains,
       (SELECT count(*) FROM verdict_history
        WHERE msg_key IS NOT NULL AND NOT deleted AND suspect
          AND record_ms >= start_ms AND record_ms < end_ms) AS suspect_verdicts
FROM runs JOIN logged_calls ON called_ms >= start_ms AND called_ms < end_ms
GROUP BY start_ms, end_ms
