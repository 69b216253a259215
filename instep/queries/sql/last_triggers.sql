-- uses: accepted_calls
SELECT household_id, max(micros) AS micros, arg_max(call_id, micros) AS call_id, count(*) AS cycles
FROM accepted_calls
GROUP BY ALL
