-- uses: attempts
SELECT household_id, server, item_type, local_id, watched_date,
       count(*) AS attempts,
       count(*) FILTER (NOT arrived_yet) AS failures_before,
       min(sent_at) AS first_sent_at,
       min(sent_at) FILTER (ok) AS delivered_at,
       CASE WHEN bool_or(ok) THEN 'delivered'
            WHEN bool_or(newest_arrived > watched_date) THEN 'superseded' ELSE 'open' END AS outcome
FROM (
    SELECT *,
           bool_or(ok) OVER (PARTITION BY household_id, server, item_type, local_id, watched_date
                             ORDER BY sent_at, delivery_id) AS arrived_yet,
           max(watched_date) FILTER (ok) OVER (
               PARTITION BY household_id, server, item_type, local_id)
               AS newest_arrived
    FROM attempts
)
GROUP BY household_id, server, item_type, local_id, watched_date
