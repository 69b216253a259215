-- The updates of every unblocked fetch, under both prune rules.
-- uses: plan_all_updates over separated_cycles, cycle_status
SELECT prune_always, cycle_no, household_id, server, item_type, local_id, source_server,
       watched_date, watched_progress, watched_position_ticks, is_favorite,
       coalesce(write_status BETWEEN 200 AND 299, false) AS ok
FROM (
    SELECT household_id.cycle_no, household_id.prune_always,
           * REPLACE (household_id.id AS household_id)
    FROM plan_all_updates_over_separated_cycles
)
SEMI JOIN fetches USING (household_id, server, item_type, cycle_no)
JOIN cycle_status USING (household_id, item_type, cycle_no)
LEFT JOIN media_servers USING (household_id, server)
WHERE reconcile
