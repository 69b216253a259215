-- uses: logged_requests
WITH placed AS (
    SELECT *, row_number() OVER in_order AS place, lead(ts) OVER in_order AS next_ts
    FROM logged_requests
    WINDOW in_order AS (PARTITION BY household_id, server ORDER BY ts, request_id)
), failed AS (
    SELECT *, place - row_number() OVER (PARTITION BY household_id, server ORDER BY place) AS run
    FROM placed
    WHERE error_kind IS NOT NULL
)
SELECT first(request_id ORDER BY place) AS first_request_id, household_id, server,
       min(ts) AS began_at, max(ts) AS last_failed_at, count(*) AS failures,
       last(next_ts ORDER BY place) AS recovered_at
FROM failed
GROUP BY household_id, server, run
HAVING count(*) >= 3
