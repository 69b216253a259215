-- uses: keyed_copies
WITH holdings AS (
    SELECT household_id, item_type, server, match_key, max(watched_date) AS played,
           count(*) OVER (PARTITION BY household_id, item_type, server) AS held
    FROM keyed_copies
    GROUP BY household_id, item_type, server, match_key
)
SELECT household_id, item_type, a.server AS server_a, b.server AS server_b,
       count(*) AS shared,
       min(a.held) - count(*) AS only_a,
       min(b.held) - count(*) AS only_b,
       count(*) FILTER (a.played > 0 AND a.played > b.played) AS a_ahead,
       count(*) FILTER (b.played > 0 AND b.played > a.played) AS b_ahead
FROM holdings a JOIN holdings b USING (household_id, item_type, match_key)
WHERE a.server < b.server
GROUP BY ALL
