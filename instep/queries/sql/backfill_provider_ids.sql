WITH numbers AS (
    SELECT *, 'tmdb' AS via, tmdb_id AS number FROM stored_copies
    UNION ALL
    SELECT *, 'tvdb', tvdb_id FROM stored_copies
), ballots AS (
    SELECT item_type, via, number, imdb_id AS proposed_imdb_id,
           count(DISTINCT household_id) AS votes,
           count(*) OVER (PARTITION BY item_type, via, number) AS candidates
    FROM numbers
    WHERE imdb_id IS NOT NULL
    GROUP BY item_type, via, number, imdb_id
)
SELECT household_id, server, item_type, local_id, via, proposed_imdb_id, votes, candidates
FROM numbers JOIN ballots USING (item_type, via, number)
WHERE imdb_id IS NULL
QUALIFY row_number() OVER (PARTITION BY household_id, server, item_type, local_id
                           ORDER BY via, votes DESC, proposed_imdb_id) = 1
