WITH checked AS (
    SELECT 'stored_copies' AS table_name, household_id, server, item_type,
           coalesce(local_id, '') AS id,
           [if(local_id IS NULL, 'null_local_id', NULL), if(name IS NULL, 'null_name', NULL),
            if(runtime IS NULL, 'null_runtime', NULL)] AS rules
    FROM stored_copies
    UNION ALL
    SELECT 'sync_cursors', household_id, server, item_type, '',
           [if(last_sync > 0, NULL, 'last_sync')]
    FROM sync_cursors
    UNION ALL
    SELECT 'item_feed', household_id, server, item_type, coalesce(local_id, ''),
           [if(local_id IS NULL, 'null_local_id', NULL), if(name IS NULL, 'null_name', NULL),
            if(runtime IS NULL, 'null_runtime', NULL),
            if(user_data IS NULL, 'null_user_data', NULL)]
    FROM item_feed
), counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY table_name, household_id, server, item_type, id) AS sharing
    FROM checked
), broken AS (
    SELECT *, unnest(rules || [if(item_type IN ('Movie', 'Episode'), NULL, 'item_type'),
                               if(sharing > 1, 'repeated_key', NULL)]) AS broken_rule
    FROM counted
)
SELECT table_name, household_id, server, item_type, id AS local_id, broken_rule,
       count(*) AS row_count
FROM broken
WHERE broken_rule IS NOT NULL
GROUP BY ALL
