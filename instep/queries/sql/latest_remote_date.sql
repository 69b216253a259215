-- uses: latest_candidates
SELECT DISTINCT household_id, item_type, match_key, watched_date, tied FROM latest_candidates
