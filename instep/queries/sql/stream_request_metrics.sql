-- uses: logged_requests
SELECT to_timestamp(floor(epoch_us(ts) / 3.6e9) * 3600) AS hour_start, http_method,
       count(*) AS requests, count(error_kind) AS errors,
       count(*) FILTER (taken <= 0.75) AS le_075, count(*) FILTER (taken <= 0.9) AS le_090,
       count(*) FILTER (taken <= 0.95) AS le_095, count(*) FILTER (taken <= 0.99) AS le_099,
       count(taken) AS observed, coalesce(sum(taken), 0) AS sum_seconds
FROM (SELECT *, if(status_code IS NULL, NULL, duration_s) AS taken FROM logged_requests)
GROUP BY ALL
