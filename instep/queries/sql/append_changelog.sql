-- uses: attempts
SELECT delivery_id,
       (SELECT coalesce(max(audit_id), 0) FROM audit_log) + row_number() OVER (ORDER BY delivery_id)
           AS audit_id,
       * EXCLUDE (delivery_id)
FROM (
    SELECT delivery_id, household_id, server, item_type, local_id, sent_second AS change_date,
           watched_date AS new_watched_date, watched_progress AS new_watched_progress,
           watched_position_ticks AS new_watched_position_ticks, is_favorite AS new_is_favorite
    FROM attempts
    WHERE ok
)
ANTI JOIN audit_log USING (household_id, server, item_type, local_id, change_date, new_watched_date)
