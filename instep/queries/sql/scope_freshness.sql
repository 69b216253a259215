-- uses: lookup_cursors, judged_fetches
WITH reads AS (
    SELECT household_id, server, item_type,
           last(started_at ORDER BY cycle_no) FILTER (failure IS NULL) AS last_ok_at,
           last(started_at ORDER BY cycle_no) FILTER (failure IS NULL AND since IS NULL)
               AS last_full_at,
           count(*) FILTER (only_failures_follow) AS failures
    FROM (
        SELECT *, bool_and(failure IS NOT NULL) OVER (
            PARTITION BY household_id, server, item_type
            ORDER BY cycle_no DESC) AS only_failures_follow
        FROM judged_fetches
    )
    GROUP BY ALL
), seen AS (
    SELECT household_id, server, item_type, max(last_seen) AS last_seen
    FROM stored_copies GROUP BY ALL
)
SELECT household_id, server, item_type, last_ok_at, last_full_at,
       coalesce(failures, 0) AS failures_since, last_seen, last_sync
FROM lookup_cursors
LEFT JOIN reads USING (household_id, server, item_type)
LEFT JOIN seen USING (household_id, server, item_type)
