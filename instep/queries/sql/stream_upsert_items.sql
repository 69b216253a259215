-- uses: reported_states
SELECT * EXCLUDE (received_at, state_no)
FROM reported_states
QUALIFY state_no = max(state_no) OVER (PARTITION BY household_id, server, item_type, local_id)
