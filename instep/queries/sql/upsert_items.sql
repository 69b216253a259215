-- uses: stream_upsert_items
SELECT merged.* EXCLUDE (arrival_id),
       CASE WHEN arrival_id IS NULL THEN 'kept'
            WHEN saved.name IS NULL THEN 'inserted' ELSE 'replaced' END AS merge_action
FROM stream_upsert_items merged
LEFT JOIN stored_copies saved USING (household_id, server, item_type, local_id)
