-- uses: sourced_copies
SELECT household_id, server, item_type, local_id, match_key, watched_date,
       src.server AS source_server, src.local_id AS source_local_id,
       src.watched_date AS source_watched_date
FROM sourced_copies
