-- uses: cycle_updates
SELECT * EXCLUDE (prune_always) FROM cycle_updates WHERE NOT prune_always
