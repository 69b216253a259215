-- uses: plan_all_updates
SELECT household_id, server, own.series_name,
       count(*) AS episodes,
       count(*) FILTER (own.watched_date > 0) AS played,
       count(source_server) AS pending,
       count(*) FILTER (own.watched_date > 0 OR source_server IS NOT NULL) AS played_after,
       nullif(max(greatest(own.watched_date, planned.watched_date, 0)), 0) AS last_played_after
FROM stored_copies own
LEFT JOIN plan_all_updates planned USING (household_id, server, item_type, local_id)
WHERE item_type = 'Episode'
GROUP BY ALL
