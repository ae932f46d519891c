-- uses: latest_per_key
SELECT (SELECT max(src_offset) FROM verdict_messages)
           + row_number() OVER (PARTITION BY k.src_partition ORDER BY k.src_offset) AS src_offset,
       src_partition, 1710720000000 AS record_ms, msg_key, NULL::VARCHAR AS value
FROM latest_per_key k
WHERE NOT deleted AND 1710720000000 - k.record_ms >= 3600000
