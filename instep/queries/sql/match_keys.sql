-- uses: keyed_copies
SELECT household_id, server, item_type, local_id, match_key, key_tier FROM keyed_copies
