SELECT household_id, server, unnest(['Movie', 'Episode']) AS item_type FROM media_servers
