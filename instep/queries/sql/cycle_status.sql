-- uses: judged_fetches
SELECT household_id, cycle_no, item_type,
       count(*) AS servers,
       count(failure) AS failed_servers,
       coalesce(string_agg(server || ':' || failure, ';' ORDER BY server), '') AS errors,
       count(failure) = 0 AS reconcile,
       sum(count(failure)) OVER (PARTITION BY household_id, cycle_no) = 0 AS household_ok
FROM judged_fetches
GROUP BY household_id, cycle_no, item_type
