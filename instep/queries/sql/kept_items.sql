-- The items that count, of the successful fetches, as library rows.
-- uses: judged_fetches, read_pages, scan_item_pages, instants, provider_numbers
SELECT fetch_id, cycle_no, since, start_index, item_no,
       household_id, server, item_type, local_id, name,
       if(item_type = 'Episode', series_name, '') AS series_name,
       if(item_type = 'Episode', season_name, '') AS season_name,
       (SELECT number FROM provider_numbers WHERE raw = imdb) AS imdb_id,
       (SELECT number FROM provider_numbers WHERE raw = tmdb) AS tmdb_id,
       (SELECT number FROM provider_numbers WHERE raw = tvdb AND item_type = 'Episode') AS tvdb_id,
       runtime, coalesce(played_second, 0) AS watched_date, played_percentage AS watched_progress,
       playback_position_ticks AS watched_position_ticks, is_favorite, started_second AS last_seen
FROM judged_fetches
JOIN read_pages USING (fetch_id)
JOIN scan_item_pages USING (fetch_id, start_index)
LEFT JOIN instants ON written = last_played_date
WHERE failure IS NULL AND (NOT crosses OR played_at > since::HUGEINT * 1000000)
