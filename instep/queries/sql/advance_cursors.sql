-- uses: configured_scopes, delivery_summary
WITH covered AS (
    SELECT household_id, server, item_type, cycle_started_at,
           CASE WHEN updates IS NULL THEN floor(epoch_us(cycle_started_at) / 1e6)::BIGINT
                WHEN NOT any_failed THEN oldest_watched_date - 1 END AS proposed,
           if(updates IS NULL, 'idle', 'written') AS how
    FROM configured_scopes
    JOIN (SELECT DISTINCT household_id, cycle_started_at FROM deliveries) USING (household_id)
    FULL JOIN delivery_summary USING (household_id, server, item_type, cycle_started_at)
), moved AS (
    SELECT household_id, server, item_type,
           last(proposed ORDER BY cycle_started_at) FILTER (proposed > 0) AS moved_to,
           last(how ORDER BY cycle_started_at) FILTER (proposed > 0) AS moved_by
    FROM covered
    GROUP BY ALL
)
SELECT household_id, server, item_type, last_sync AS old_last_sync,
       coalesce(moved_to, last_sync) AS last_sync, coalesce(moved_by, 'unchanged') AS set_by
FROM sync_cursors FULL JOIN moved USING (household_id, server, item_type)
