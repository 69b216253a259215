-- uses: intervals, lookup_cursors
WITH upcoming AS (
    SELECT household_id, full_mins // sync_mins AS period,
           coalesce(max(cycle_no)::BIGINT + 1, 0) AS n
    FROM intervals LEFT JOIN fetches USING (household_id)
    WHERE divisible
    GROUP BY ALL
)
SELECT household_id, server, item_type, n AS cycle_no, last_sync,
       if(last_sync IS NULL OR n % period = 0, 'full', 'delta') AS fetch_mode,
       if(fetch_mode = 'full', 500, 25) AS page_size,
       if(fetch_mode = 'full', NULL, last_sync) AS since
FROM lookup_cursors JOIN upcoming USING (household_id)
