-- uses: reported_states
WITH starts AS (
    SELECT *, (watched_date, watched_progress, watched_position_ticks, is_favorite) AS playback
    FROM reported_states
    QUALIFY playback IS DISTINCT FROM lag(playback) OVER (
        PARTITION BY household_id, server, item_type, local_id ORDER BY state_no)
)
SELECT household_id, server, item_type, local_id, (row_number() OVER in_order)::INT AS version_no,
       watched_date, watched_progress, watched_position_ticks, is_favorite,
       received_at AS valid_from, lead(received_at) OVER in_order AS valid_to,
       coalesce(watched_date < lag(watched_date) OVER in_order, false) AS went_back
FROM starts
WINDOW in_order AS (PARTITION BY household_id, server, item_type, local_id ORDER BY state_no)
