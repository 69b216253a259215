-- uses: intervals
SELECT household_id, '' AS server, 'sync_interval' AS broken_rule FROM intervals WHERE NOT sync_ok
UNION ALL
SELECT household_id, '', 'full_interval' FROM intervals WHERE NOT full_ok
UNION ALL
SELECT household_id, '', 'not_divisible' FROM intervals WHERE NOT divisible
UNION ALL
SELECT household_id, '', 'no_servers' FROM households ANTI JOIN media_servers USING (household_id)
UNION ALL
SELECT household_id, server, 'url' FROM media_servers
WHERE NOT regexp_matches(coalesce(url, ''), '^[hH][tT][tT][pP][sS]?://[^/?# ]')
UNION ALL
SELECT household_id, server, 'user_name' FROM media_servers
WHERE NOT regexp_full_match(coalesce(user_name, ''), '[A-Za-z0-9]+')
