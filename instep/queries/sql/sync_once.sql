-- uses: sync_cycles
SELECT * EXCLUDE (cycle_no, last_sync),
       CASE WHEN ok AND min(watched_date) OVER same_scope > 1
            THEN min(watched_date) OVER same_scope - 1 ELSE last_sync END AS next_cursor
FROM sync_cycles LEFT JOIN sync_cursors USING (household_id, server, item_type)
WHERE cycle_no = 0
WINDOW same_scope AS (PARTITION BY household_id, server, item_type)
