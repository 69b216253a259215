-- uses: judged_fetches, cycle_status, sync_cycles, refresh_library
WITH runs AS (
    SELECT household_id, server, item_type, cycle_no, reconcile,
           count(*) FILTER (ok) AS sent,
           count(*) FILTER (NOT ok) AS failed,
           coalesce(min(watched_date) - 1, min(started_second)) AS proposed
    FROM judged_fetches
    JOIN cycle_status USING (household_id, item_type, cycle_no)
    LEFT JOIN sync_cycles USING (household_id, server, item_type, cycle_no)
    GROUP BY ALL
), held AS (
    SELECT household_id, server, item_type, count(*) AS copies FROM refresh_library GROUP BY ALL
)
SELECT household_id, server, item_type,
       count(*) AS cycles,
       count(*) FILTER (NOT reconcile) AS blocked_cycles,
       coalesce(min(copies), 0) AS copies,
       sum(sent)::BIGINT AS updates_sent,
       sum(failed)::BIGINT AS updates_failed,
       coalesce(last(proposed ORDER BY cycle_no) FILTER (reconcile AND failed = 0 AND proposed > 0),
                min(last_sync)) AS last_sync
FROM runs
LEFT JOIN held USING (household_id, server, item_type)
LEFT JOIN sync_cursors USING (household_id, server, item_type)
GROUP BY household_id, server, item_type
