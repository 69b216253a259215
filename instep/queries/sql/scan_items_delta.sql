-- uses: kept_items
SELECT fetch_id, start_index, item_no, household_id, server, item_type, local_id, watched_date
FROM kept_items
WHERE since IS NOT NULL
