-- Each household's library after each of its cycles, under both prune rules.
-- uses: judged_fetches, sightings
WITH cycles AS (
    SELECT DISTINCT household_id, cycle_no AS at_cycle, unnest([false, true]) AS prune_always
    FROM fetches
), arrivals AS (
    SELECT *, -1e18::BIGINT AS cycle_no FROM stored_copies
    UNION ALL BY NAME
    SELECT * EXCLUDE (fetch_id, since) FROM sightings
), latest AS (
    FROM arrivals JOIN cycles USING (household_id)
    WHERE cycle_no <= at_cycle
    QUALIFY cycle_no = max(cycle_no) OVER (
        PARTITION BY household_id, server, item_type, local_id, at_cycle)
)
SELECT * EXCLUDE (cycle_no)
FROM latest
WHERE NOT EXISTS (
    FROM judged_fetches later
    WHERE later.household_id = latest.household_id AND later.server = latest.server
      AND later.item_type = latest.item_type AND later.failure IS NULL
      AND (later.since IS NULL OR latest.prune_always)
      AND later.cycle_no > latest.cycle_no AND later.cycle_no <= latest.at_cycle
      AND later.started_second > latest.last_seen)
