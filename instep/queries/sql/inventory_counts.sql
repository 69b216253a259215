-- uses: last_full_fetches, fetch_results
SELECT household_id, server, lower(item_type) AS type_label, items_kept AS item_count,
       started_second AS fetched_at
FROM last_full_fetches JOIN fetch_results USING (fetch_id)
