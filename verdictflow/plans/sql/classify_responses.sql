-- uses: logged_calls
SELECT call_id, domain,
       if(as_is_verdict IS NULL, 'KO', 'OK') AS old_state, as_is_verdict AS old_suspect,
       if(verdict IS NULL, 'KO', 'OK') AS new_state, verdict AS new_suspect,
       strftime(make_timestamp(called_ms * 1000), '%Y-%m-%dT%H:%M:%S.%gZ') AS fetched_text
FROM logged_calls
