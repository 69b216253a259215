-- uses: sourced_copies
SELECT household_id, server, item_type,
       count(*) AS updates,
       count(*) FILTER (watched_date = 0) AS first_plays,
       count(*) FILTER (src.is_favorite > is_favorite) AS favorites_set,
       count(*) FILTER (src.is_favorite < is_favorite) AS favorites_lost,
       count(*) FILTER (src.watched_position_ticks > 0
                        AND src.watched_position_ticks < watched_position_ticks) AS rewinds,
       count(*) FILTER (src.watched_position_ticks > 0) AS unfinished,
       count(*) FILTER (src.watched_date > src.last_seen) AS future_dated
FROM sourced_copies
GROUP BY ALL
