-- uses: provider_numbers
SELECT household_id, server, provider,
       count(*) FILTER (coalesce(raw, '') = '') AS absent,
       count(*) FILTER (raw <> '' AND number IS NULL) AS lost,
       count(number) FILTER (regexp_full_match(raw, '(tt)?[0-9]+')) AS clean,
       count(number) FILTER (NOT regexp_full_match(raw, '(tt)?[0-9]+')) AS altered
FROM (
    SELECT household_id, server, unnest(['imdb', 'tmdb', 'tvdb']) AS provider,
           unnest([provider_ids.imdb, provider_ids.tmdb, provider_ids.tvdb]) AS raw
    FROM (SELECT DISTINCT * FROM item_feed)
)
LEFT JOIN provider_numbers USING (raw)
GROUP BY ALL
