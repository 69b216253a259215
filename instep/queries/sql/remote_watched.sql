-- uses: keyed_copies
SELECT household_id, server, item_type, local_id, match_key, watched_date, watched_progress,
       watched_position_ticks, is_favorite
FROM keyed_copies
WHERE server <> 'main' AND watched_date > 0
