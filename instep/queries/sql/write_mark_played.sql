-- uses: sourced_copies, resolve_users
SELECT household_id, server, item_type, local_id,
       '/Users/' || user_id || '/PlayedItems/' || local_id AS url_path,
       write_status AS status_code,
       coalesce(write_status BETWEEN 200 AND 299, false) AS ok
FROM sourced_copies
JOIN resolve_users USING (household_id, server)
JOIN media_servers USING (household_id, server)
WHERE watched_date = 0 AND outcome = 'ok'
