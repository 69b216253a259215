-- uses: logged_requests
SELECT household_id, url_path, status_code,
       count(*) FILTER (duration_s <= 0.75) AS le_075,
       count(*) FILTER (duration_s <= 0.9) AS le_090,
       count(*) FILTER (duration_s <= 0.95) AS le_095,
       count(*) FILTER (duration_s <= 0.99) AS le_099,
       count(*) AS observed, sum(duration_s) AS sum_seconds
FROM logged_requests
WHERE status_code IS NOT NULL AND duration_s IS NOT NULL
GROUP BY ALL
