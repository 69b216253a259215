-- uses: keyed_copies
WITH RECURSIVE tokens AS (
    SELECT DISTINCT household_id, item_type, match_key,
           unnest([match_key, 'imdb_' || imdb_id, 'tmdb_' || tmdb_id, 'tvdb_' || tvdb_id]) AS token
    FROM keyed_copies
), neighbours AS (
    SELECT DISTINCT household_id, item_type, a.match_key, b.match_key AS reached
    FROM tokens a JOIN tokens b USING (household_id, item_type, token)
), closure AS (
    FROM neighbours
    UNION
    SELECT so_far.household_id, so_far.item_type, so_far.match_key, onward.reached
    FROM closure so_far
    JOIN neighbours onward
      ON onward.household_id = so_far.household_id AND onward.item_type = so_far.item_type
     AND onward.match_key = so_far.reached
), clusters AS (
    SELECT closure.household_id, closure.item_type, closure.match_key,
           first(server ORDER BY server, local_id) AS root_server,
           first(local_id ORDER BY server, local_id) AS root_local_id,
           count(*) AS cluster_copies,
           count(DISTINCT reached) AS cluster_keys
    FROM closure
    JOIN keyed_copies member
      ON member.household_id = closure.household_id AND member.item_type = closure.item_type
     AND member.match_key = closure.reached
    GROUP BY ALL
)
SELECT household_id, server, item_type, local_id, root_server, root_local_id, cluster_copies,
       cluster_keys
FROM keyed_copies JOIN clusters USING (household_id, item_type, match_key)
