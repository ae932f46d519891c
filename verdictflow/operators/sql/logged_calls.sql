-- Each logged call once, with its verdict.
-- uses: read_replies
SELECT * FROM read_replies WHERE call_id IS NOT NULL
