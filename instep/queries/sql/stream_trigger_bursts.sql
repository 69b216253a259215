-- uses: posts
WITH gaps AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (
        PARTITION BY household_id ORDER BY ts, call_id) AS gap
    FROM posts
), numbered AS (
    SELECT *, count(*) FILTER (gap > 30000000) OVER (
        PARTITION BY household_id ORDER BY ts, call_id) AS n
    FROM gaps
)
SELECT household_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS calls
FROM numbered
GROUP BY household_id, n
