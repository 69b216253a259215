SELECT DISTINCT call_id, household_id, ts, event_source
FROM webhook_calls WHERE http_method = 'POST'
