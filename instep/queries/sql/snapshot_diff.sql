-- uses: judged_fetches, sightings
WITH pairs AS (
    SELECT fetch_id AS later_id,
           lag(fetch_id) OVER (PARTITION BY household_id, server, item_type ORDER BY cycle_no)
               AS earlier_id
    FROM judged_fetches
    WHERE failure IS NULL AND since IS NULL
    QUALIFY earlier_id IS NOT NULL
), states AS (
    SELECT fetch_id, household_id, server, item_type, local_id, watched_date,
           (watched_date, watched_progress, watched_position_ticks, is_favorite) AS playback,
           (name, series_name, season_name, runtime, imdb_id, tmdb_id, tvdb_id) AS details
    FROM sightings
)
SELECT later_id AS fetch_id, household_id, server, item_type, local_id,
       CASE WHEN earlier.fetch_id IS NULL THEN 'added'
            WHEN later.fetch_id IS NULL THEN 'removed'
            WHEN earlier.playback IS DISTINCT FROM later.playback THEN 'playback'
            WHEN earlier.details IS DISTINCT FROM later.details THEN 'metadata' END AS change_kind,
       earlier.watched_date AS old_watched_date, later.watched_date AS new_watched_date
FROM (FROM pairs JOIN states ON fetch_id = earlier_id) earlier
FULL JOIN (FROM pairs JOIN states ON fetch_id = later_id) later
    USING (later_id, household_id, server, item_type, local_id)
WHERE change_kind IS NOT NULL
