-- Each copy's stored row, numbered 1, and then its accepted reports in order.
-- uses: converted_reports
SELECT *, row_number() OVER (PARTITION BY household_id, server, item_type, local_id
                             ORDER BY received_at NULLS FIRST, arrival_id) AS state_no
FROM (
    FROM stored_copies
    UNION ALL BY NAME
    SELECT * EXCLUDE (reject_reason) FROM converted_reports WHERE reject_reason IS NULL
)
