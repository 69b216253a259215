-- Every accepted call is planned on its own, over the library as it stood then.
-- uses: accepted_calls, resolve_users, keyed_copies over reported_states
WITH libraries AS (
    FROM keyed_copies_over_reported_states JOIN accepted_calls USING (household_id)
    WHERE received_at IS NULL OR epoch_us(received_at) <= micros
    QUALIFY state_no = max(state_no) OVER (PARTITION BY call_id, server, item_type, local_id)
), last_updates AS (
    SELECT own.household_id, own.server, own.item_type, own.local_id, own.call_id, own.micros,
           other AS src
    FROM libraries own
    JOIN libraries other
      ON other.call_id = own.call_id AND other.item_type = own.item_type
     AND other.match_key = own.match_key AND other.server <> own.server
     AND other.watched_date > greatest(own.watched_date, 0)
    QUALIFY row_number() OVER (
        PARTITION BY own.household_id, own.server, own.item_type, own.local_id
        ORDER BY own.micros DESC, other.watched_date DESC, other.server, other.local_id) = 1
), last_calls AS (
    SELECT household_id, max(micros) AS last_micros FROM accepted_calls GROUP BY ALL
)
SELECT household_id, server, item_type, local_id, call_id, src.server AS source_server,
       src.watched_date AS watched_date, src.watched_progress AS watched_progress,
       src.watched_position_ticks AS watched_position_ticks, src.is_favorite AS is_favorite,
       CASE WHEN user_id IS NULL THEN 'no_user'
            WHEN write_status BETWEEN 200 AND 299 THEN 'sent' ELSE 'failed' END AS outcome,
       CASE WHEN user_id IS NOT NULL THEN write_status END AS status_code,
       micros = last_micros AS still_planned
FROM last_updates
JOIN resolve_users USING (household_id, server)
JOIN media_servers USING (household_id, server)
JOIN last_calls USING (household_id)
