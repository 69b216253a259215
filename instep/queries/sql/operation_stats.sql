SELECT household_id, operation_name, count(*) FILTER (NOT ok) AS errors,
       count(*) FILTER (taken <= 0.75) AS le_075, count(*) FILTER (taken <= 0.9) AS le_090,
       count(*) FILTER (taken <= 0.95) AS le_095, count(*) FILTER (taken <= 0.99) AS le_099,
       count(taken) AS observed, coalesce(sum(taken), 0) AS sum_seconds
FROM (SELECT DISTINCT *, if(ok, duration_s, NULL) AS taken FROM operation_log)
GROUP BY ALL
