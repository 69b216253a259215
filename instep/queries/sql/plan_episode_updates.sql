-- uses: plan_all_updates
SELECT household_id, local_id, name, series_name, watched_date, watched_progress,
       watched_position_ticks, is_favorite
FROM plan_all_updates
WHERE server = 'main' AND item_type = 'Episode'
