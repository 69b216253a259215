-- uses: keyed_copies
SELECT household_id, item_type, match_key, watched_date,
       count(DISTINCT server) AS servers,
       count(DISTINCT is_favorite) > 1 AS favorite_differs,
       count(DISTINCT watched_position_ticks) > 1 AS position_differs,
       count(DISTINCT watched_progress) > 1 AS progress_differs
FROM (
    FROM keyed_copies
    QUALIFY watched_date = max(watched_date) OVER (PARTITION BY household_id, item_type, match_key)
)
GROUP BY household_id, item_type, match_key, watched_date
HAVING servers > 1 AND (favorite_differs OR position_differs OR progress_differs)
