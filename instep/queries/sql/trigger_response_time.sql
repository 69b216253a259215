-- uses: accepted_calls
SELECT call_id, calls.household_id, request_id, epoch_us(ts) - micros AS wait_micros
FROM accepted_calls calls
LEFT JOIN request_log requests
  ON requests.household_id = calls.household_id
 AND epoch_us(ts) >= micros AND epoch_us(ts) < micros + 30000000
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY ts, request_id) = 1
