SELECT household_id, server, item_type, local_id,
       (row_number() OVER (PARTITION BY household_id, server, item_type
                           ORDER BY watched_date DESC, local_id))::INT AS play_rank,
       name, watched_date, watched_progress, watched_position_ticks, is_favorite
FROM stored_copies
QUALIFY play_rank <= 25
