-- uses: keyed_copies
SELECT household_id, item_type, match_key, server, local_id, name, series_name, watched_date,
       watched_progress, watched_position_ticks, is_favorite,
       count(*) OVER title AS copies,
       count(DISTINCT server) OVER title AS servers,
       count(*) OVER (
           PARTITION BY household_id, item_type, match_key, watched_date) AS newest_copies
FROM keyed_copies
WINDOW title AS (PARTITION BY household_id, item_type, match_key)
QUALIFY row_number() OVER (title ORDER BY watched_date DESC, server, local_id) = 1
    AND watched_date > 0
