-- The library of each triggered household at its last accepted call.
-- uses: reported_states, last_triggers
FROM reported_states JOIN last_triggers USING (household_id)
WHERE received_at IS NULL OR epoch_us(received_at) <= micros
QUALIFY state_no = max(state_no) OVER (PARTITION BY household_id, server, item_type, local_id)
