-- uses: judged_fetches, sightings
WITH after_delta AS (
    SELECT fetch_id,
           lag(since) OVER (
               PARTITION BY household_id, server, item_type ORDER BY cycle_no) AS cursor_was
    FROM judged_fetches
    WHERE failure IS NULL
    QUALIFY since IS NULL AND cursor_was IS NOT NULL
)
SELECT seen.fetch_id, household_id, server, item_type, local_id,
       arg_max(earlier.watched_date, earlier.cycle_no) AS known_watched_date,
       seen.watched_date, cursor_was AS since
FROM sightings seen
JOIN after_delta USING (fetch_id)
JOIN sightings earlier USING (household_id, server, item_type, local_id)
WHERE earlier.cycle_no < seen.cycle_no AND seen.watched_date BETWEEN 1 AND cursor_was
GROUP BY seen.fetch_id, household_id, server, item_type, local_id, seen.watched_date, cursor_was
HAVING seen.watched_date > known_watched_date
