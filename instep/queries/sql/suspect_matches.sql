-- uses: keyed_copies
SELECT household_id, item_type, match_key,
       count(*) AS copies,
       count(DISTINCT tmdb_id) > 1 OR count(DISTINCT tvdb_id) > 1 AS id_conflict,
       coalesce(10 * max(runtime::HUGEINT) FILTER (runtime > 0)
                > 11 * min(runtime::HUGEINT) FILTER (runtime > 0), false) AS runtime_conflict,
       bool_or(key_tier = 'name' AND name = '') AS blank_key
FROM keyed_copies
GROUP BY household_id, item_type, match_key
HAVING count(DISTINCT server) > 1 AND (id_conflict OR runtime_conflict OR blank_key)
