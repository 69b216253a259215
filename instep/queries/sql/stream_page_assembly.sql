-- uses: judged_fetches, fetch_results
SELECT fetch_id, household_id, server, item_type, cycle_no, pages_read, items_kept, ready_at
FROM judged_fetches JOIN fetch_results USING (fetch_id, pages_read)
WHERE fetch_results.failure IS NULL
