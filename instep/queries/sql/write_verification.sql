WITH latest AS (
    SELECT *, count(DISTINCT change_date) OVER (
        PARTITION BY household_id, server, item_type, local_id, new_watched_date) AS times_written
    FROM audit_log
    QUALIFY row_number() OVER (PARTITION BY household_id, server, item_type, local_id
                               ORDER BY change_date DESC, audit_id DESC) = 1
)
SELECT household_id, server, item_type, local_id, change_date, new_watched_date, times_written,
       watched_date AS stored_watched_date,
       CASE WHEN watched_date IS NULL THEN 'removed'
            WHEN watched_date = new_watched_date THEN 'kept'
            WHEN watched_date > new_watched_date THEN 'newer'
            WHEN last_seen < change_date THEN 'not_refetched' ELSE 'reverted' END AS verdict
FROM latest LEFT JOIN stored_copies USING (household_id, server, item_type, local_id)
