-- uses: posts, accepted_calls
SELECT posts.call_id, posts.household_id,
       if(posts.call_id = passed.call_id, 200, 429) AS status_code,
       passed.call_id AS accepted_call_id
FROM posts
ASOF JOIN accepted_calls passed
  ON passed.household_id = posts.household_id AND passed.micros <= epoch_us(posts.ts)
UNION ALL
SELECT DISTINCT call_id, household_id, 405, NULL FROM webhook_calls WHERE http_method <> 'POST'
