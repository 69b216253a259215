-- uses: judged_fetches
FROM judged_fetches
WHERE failure IS NULL AND since IS NULL
QUALIFY cycle_no = max(cycle_no) OVER (PARTITION BY household_id, server, item_type)
