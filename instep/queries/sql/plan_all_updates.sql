-- uses: sourced_copies
SELECT household_id, server, item_type, local_id, src.server AS source_server,
       src.name AS name, src.series_name AS series_name, src.watched_date AS watched_date,
       src.watched_progress AS watched_progress,
       src.watched_position_ticks AS watched_position_ticks, src.is_favorite AS is_favorite
FROM sourced_copies
