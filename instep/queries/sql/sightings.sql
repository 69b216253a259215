-- The last kept occurrence of each item in each fetch.
-- uses: kept_items
SELECT * EXCLUDE (start_index, item_no)
FROM kept_items
QUALIFY row_number() OVER (
    PARTITION BY fetch_id, local_id ORDER BY start_index DESC, item_no DESC) = 1
