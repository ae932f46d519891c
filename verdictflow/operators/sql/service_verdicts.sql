-- What the service says about each domain.
-- uses: read_replies
SELECT domain, status, body, error, verdict, as_is_verdict FROM read_replies WHERE call_id IS NULL
