-- Every stored copy with its match key and the key's tier.
SELECT *, split_part(match_key, '_', 1) AS key_tier
FROM (
    SELECT *,
           CASE WHEN imdb_id IS NOT NULL THEN 'imdb_' || imdb_id
                WHEN tmdb_id IS NOT NULL THEN 'tmdb_' || tmdb_id
                WHEN item_type <> 'Episode' THEN 'name_' || name || '_' || runtime
                WHEN tvdb_id IS NOT NULL THEN 'tvdb_' || tvdb_id
                ELSE 'name_' || name || '_' || series_name || '_' || season_name || '_' || runtime
           END AS match_key
    FROM stored_copies
)
