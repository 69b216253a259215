-- Every raw provider id in the pages and the feed that yields a number.
-- uses: page_entries
WITH texts AS (
    SELECT unnest(map_values(providers)) AS raw FROM page_entries
    UNION
    SELECT unnest([provider_ids.imdb, provider_ids.tmdb, provider_ids.tvdb]) FROM item_feed
)
SELECT raw, try_cast(kept AS BIGINT) AS number
FROM (SELECT raw, array_to_string(regexp_extract_all(raw, '\p{Nd}|-'), '') AS kept FROM texts)
WHERE regexp_full_match(kept, '-?[0-9]+') AND number <> 0
