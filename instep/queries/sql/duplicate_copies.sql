-- uses: keyed_copies
SELECT household_id, server, item_type, match_key,
       count(*) AS copies,
       min(local_id) FILTER (place = 1) AS newest_local_id,
       max(watched_date) AS newest_watched_date,
       min(watched_date) AS oldest_watched_date,
       count(*) FILTER (place > 1) AS behind
FROM (
    SELECT *, rank() OVER (PARTITION BY household_id, server, item_type, match_key
                           ORDER BY watched_date DESC) AS place
    FROM keyed_copies
)
GROUP BY ALL
HAVING count(*) > 1
