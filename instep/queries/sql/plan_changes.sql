-- uses: plan_all_updates, plan_all_updates over upsert_items
SELECT household_id, server, item_type, local_id,
       CASE WHEN earlier.source_server IS NULL THEN 'added'
            WHEN later.source_server IS NULL THEN 'resolved' ELSE 'changed' END AS change_kind,
       earlier.watched_date AS old_watched_date, later.source_server, later.watched_date,
       later.watched_progress, later.watched_position_ticks, later.is_favorite
FROM plan_all_updates earlier
FULL JOIN plan_all_updates_over_upsert_items later USING (household_id, server, item_type, local_id)
WHERE earlier.watched_date IS DISTINCT FROM later.watched_date
   OR earlier.watched_progress <> later.watched_progress
   OR earlier.watched_position_ticks <> later.watched_position_ticks
   OR earlier.is_favorite <> later.is_favorite
