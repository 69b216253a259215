-- uses: posts, accepted_calls
SELECT household_id, event_source, count(*) AS received, count(*) - count(micros) AS rejected,
       count(micros) AS cooldowns
FROM posts LEFT JOIN accepted_calls USING (household_id, call_id)
GROUP BY ALL
