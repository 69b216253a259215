-- uses: attempts
WITH still_failing AS (
    FROM attempts
    QUALIFY NOT bool_or(ok) OVER (PARTITION BY household_id, server, item_type, local_id
                                  ORDER BY sent_at DESC, delivery_id DESC)
)
SELECT household_id, server, item_type, local_id, delivery_id, watched_date, status_code,
       count(*) OVER same_copy AS failures, min(sent_at) OVER same_copy AS failing_since
FROM still_failing
WINDOW same_copy AS (PARTITION BY household_id, server, item_type, local_id)
QUALIFY row_number() OVER (same_copy ORDER BY sent_at DESC, delivery_id DESC) = 1
