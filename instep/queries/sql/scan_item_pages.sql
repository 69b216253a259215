-- uses: page_documents, page_entries, instants
WITH typed AS (
    SELECT fetch_id, start_index, doc AS part, unnest([
        {path: '$.Items', allowed: 'ARRAY'},
        {path: '$.TotalRecordCount', allowed: 'U?BIGINT'},
        {path: '$.StartIndex', allowed: 'U?BIGINT'}]) AS field
    FROM page_documents
    UNION ALL
    SELECT fetch_id, start_index, item, unnest([
        {path: '$', allowed: 'OBJECT'},
        {path: '$.RunTimeTicks', allowed: 'U?BIGINT'},
        {path: '$.ProviderIds', allowed: 'OBJECT'},
        {path: '$.UserData', allowed: 'OBJECT'},
        {path: '$.UserData.PlayedPercentage', allowed: 'U?BIGINT|DOUBLE'},
        {path: '$.UserData.PlaybackPositionTicks', allowed: 'U?BIGINT'},
        {path: '$.UserData.PlayCount', allowed: 'U?BIGINT'},
        {path: '$.UserData.IsFavorite', allowed: 'BOOLEAN'},
        {path: '$.UserData.Played', allowed: 'BOOLEAN'}])
    FROM page_entries
), corrupt_pages AS (
    SELECT fetch_id, start_index FROM page_documents WHERE doc IS NULL
    UNION
    SELECT fetch_id, start_index FROM typed
    WHERE NOT regexp_full_match(json_type(part, field.path), field.allowed || '|NULL')
    UNION
    SELECT fetch_id, start_index FROM page_entries
    WHERE (item ->> '$.UserData.LastPlayedDate') IS NOT NULL
      AND (item ->> '$.UserData.LastPlayedDate') NOT IN (SELECT written FROM instants)
)
SELECT fetch_id, start_index, item_no, false AS corrupt,
       coalesce(item ->> 'Id', '') AS local_id,
       coalesce(item ->> 'Name', '') AS name,
       coalesce(item ->> 'SeriesName', '') AS series_name,
       coalesce(item ->> 'SeasonName', '') AS season_name,
       coalesce(try_cast(item ->> 'RunTimeTicks' AS BIGINT), 0) AS runtime,
       providers['imdb'] AS imdb, providers['tmdb'] AS tmdb, providers['tvdb'] AS tvdb,
       item ->> '$.UserData.LastPlayedDate' AS last_played_date,
       coalesce(try_cast(item ->> '$.UserData.PlayedPercentage' AS DOUBLE), 0) AS played_percentage,
       coalesce(try_cast(item ->> '$.UserData.PlaybackPositionTicks' AS BIGINT), 0)
           AS playback_position_ticks,
       coalesce((item ->> '$.UserData.IsFavorite') = 'true', false) AS is_favorite,
       coalesce(try_cast(item ->> '$.UserData.PlayCount' AS BIGINT), 0) AS play_count,
       coalesce((item ->> '$.UserData.Played') = 'true', false) AS played
FROM page_entries ANTI JOIN corrupt_pages USING (fetch_id, start_index)
UNION ALL BY NAME
SELECT fetch_id, start_index, -1 AS item_no, true AS corrupt FROM corrupt_pages
