-- uses: last_full_fetches, kept_items
SELECT household_id, server, item_type, local_id, name, watched_date, last_seen, fetch_id,
       started_second AS cut_off
FROM stored_copies
JOIN last_full_fetches USING (household_id, server, item_type)
ANTI JOIN kept_items USING (fetch_id, local_id)
WHERE last_seen < started_second
