SELECT * FROM stored_copies SEMI JOIN media_servers USING (household_id, server)
