-- Each cycle's library as a household of its own, so that one plan covers them all.
-- uses: cycle_libraries
SELECT * REPLACE (
    {id: household_id, cycle_no: at_cycle, prune_always: prune_always} AS household_id)
FROM cycle_libraries
