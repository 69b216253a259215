-- uses: plan_all_updates, resolve_users
WITH attempts AS (
    SELECT planned.*,
           CASE WHEN user_id IS NULL THEN 'no_user'
                WHEN write_status BETWEEN 200 AND 299 THEN 'sent' ELSE 'failed' END AS outcome,
           CASE WHEN user_id IS NOT NULL THEN write_status END AS status_code,
           min(watched_date) OVER (PARTITION BY household_id, server, item_type) - 1 AS rewound
    FROM plan_all_updates planned
    JOIN resolve_users USING (household_id, server)
    JOIN media_servers USING (household_id, server)
)
SELECT household_id, server, item_type, local_id, watched_date, watched_progress,
       watched_position_ticks, is_favorite, outcome, status_code,
       CASE WHEN outcome = 'sent' AND rewound > 0 THEN rewound ELSE last_sync END AS next_cursor
FROM attempts LEFT JOIN sync_cursors USING (household_id, server, item_type)
