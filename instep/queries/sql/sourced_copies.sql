-- Every out-of-date copy, with the whole row of its source as src.
-- uses: keyed_copies
SELECT own.*, other AS src
FROM keyed_copies own
JOIN keyed_copies other
  ON other.household_id = own.household_id AND other.item_type = own.item_type
 AND other.match_key = own.match_key AND other.server <> own.server
 AND other.watched_date > greatest(own.watched_date, 0)
QUALIFY row_number() OVER (
    PARTITION BY own.household_id, own.server, own.item_type, own.local_id
    ORDER BY other.watched_date DESC, other.server, other.local_id) = 1
