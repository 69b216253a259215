-- uses: posts, accepted_calls
SELECT call_id, household_id, ts, call_id IN (SELECT call_id FROM accepted_calls) AS accepted
FROM posts
