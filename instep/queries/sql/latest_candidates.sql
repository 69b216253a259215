-- uses: keyed_copies
SELECT household_id, server, item_type, local_id, match_key, watched_date, watched_progress,
       watched_position_ticks, is_favorite,
       count(*) OVER (PARTITION BY household_id, item_type, match_key, watched_date) AS tied
FROM keyed_copies
WHERE server <> 'main' AND watched_date > 0
QUALIFY rank() OVER (PARTITION BY household_id, item_type, match_key ORDER BY watched_date DESC) = 1
