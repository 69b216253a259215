-- uses: cycle_libraries
SELECT * EXCLUDE (at_cycle, prune_always)
FROM cycle_libraries library
WHERE NOT prune_always
  AND at_cycle = (SELECT max(cycle_no) FROM fetches WHERE household_id = library.household_id)
UNION ALL BY NAME
FROM stored_copies ANTI JOIN fetches USING (household_id)
