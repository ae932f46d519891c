-- uses: latest_cache
SELECT domain, suspect, fetched_text, record_ms, src_offset FROM latest_cache
