-- uses: keyed_copies
WITH named AS (
    SELECT *,
           translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
           list_distinct([substring(folded, i, 3) FOR i IN range(1, length(name) - 1)]) AS grams
    FROM keyed_copies
    WHERE length(name) >= 3
)
SELECT household_id, a.server, item_type, a.local_id,
       b.server AS other_server, b.local_id AS other_local_id,
       len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
FROM named a JOIN named b USING (household_id, item_type, series_name)
WHERE a.key_tier = 'name' AND a.server <> b.server AND a.match_key <> b.match_key
  AND abs(a.runtime::HUGEINT - b.runtime) <= 100000000 AND similarity >= 0.6
