-- uses: verdicts_in_force
WITH marked AS (
    SELECT *, (lag(to_ms) OVER w = from_ms AND lag(suspect) OVER w = suspect) IS NOT TRUE AS opens
    FROM verdicts_in_force
    WINDOW w AS (PARTITION BY domain ORDER BY from_ms)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY domain ORDER BY from_ms) AS period FROM marked
)
SELECT domain, min(from_ms) AS valid_from_ms,
       nullif(max(to_ms), 9223372036854775807) AS valid_to_ms, suspect
FROM numbered
GROUP BY domain, period, suspect
