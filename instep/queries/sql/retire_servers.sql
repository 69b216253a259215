-- uses: plan_all_updates, plan_all_updates over configured_copies
SELECT household_id, server, item_type, local_id,
       earlier.source_server AS retired_server, earlier.watched_date AS retired_watched_date,
       later.source_server, later.watched_date
FROM plan_all_updates earlier
SEMI JOIN media_servers USING (household_id, server)
LEFT JOIN plan_all_updates_over_configured_copies later
    USING (household_id, server, item_type, local_id)
WHERE NOT EXISTS (
    FROM media_servers known
    WHERE known.household_id = earlier.household_id AND known.server = earlier.source_server)
