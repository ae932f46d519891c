-- uses: verdicts_in_force
SELECT sweep_ms,
       count(*) FILTER (sweep_ms - record_ms < 3600000) AS kept,
       count(*) FILTER (sweep_ms - record_ms < 3600000 AND suspect) AS kept_suspect,
       count(*) FILTER (sweep_ms - record_ms >= 3600000
           AND NOT (from_ms <= sweep_ms - 1800000 AND sweep_ms - 1800000 - record_ms >= 3600000)) AS evicted
FROM generate_series(1709251200000, 1710460800000, 1800000) AS sweeps(sweep_ms)
LEFT JOIN verdicts_in_force ON from_ms <= sweep_ms AND sweep_ms < to_ms
GROUP BY sweep_ms
