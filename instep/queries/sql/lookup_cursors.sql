-- uses: configured_scopes
SELECT household_id, server, item_type, last_sync
FROM configured_scopes LEFT JOIN sync_cursors USING (household_id, server, item_type)
