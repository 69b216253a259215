-- The distinct feed rows as library rows, rejected or not.
-- uses: instants, provider_numbers
SELECT arrival_id, received_at, household_id, server, item_type,
       coalesce(local_id, '') AS local_id,
       coalesce(name, '') AS name,
       if(item_type = 'Episode', coalesce(series_name, ''), '') AS series_name,
       if(item_type = 'Episode', coalesce(season_name, ''), '') AS season_name,
       (SELECT number FROM provider_numbers WHERE raw = feed.provider_ids.imdb) AS imdb_id,
       (SELECT number FROM provider_numbers WHERE raw = feed.provider_ids.tmdb) AS tmdb_id,
       (SELECT number FROM provider_numbers
        WHERE raw = feed.provider_ids.tvdb AND item_type = 'Episode') AS tvdb_id,
       coalesce(runtime, 0) AS runtime,
       coalesce(played_second, 0) AS watched_date,
       coalesce(user_data.played_percentage, 0) AS watched_progress,
       coalesce(user_data.playback_position_ticks, 0) AS watched_position_ticks,
       coalesce(user_data.is_favorite, false) AS is_favorite,
       floor(epoch_us(received_at) / 1e6)::BIGINT AS last_seen,
       CASE WHEN item_type NOT IN ('Movie', 'Episode') THEN 'item_type'
            WHEN user_data.last_played_date IS NOT NULL AND written IS NULL THEN 'date'
       END AS reject_reason
FROM (SELECT DISTINCT * FROM item_feed) feed
LEFT JOIN instants ON written = user_data.last_played_date
