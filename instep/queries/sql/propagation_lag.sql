WITH lags AS (
    SELECT household_id, server, min(change_date) - new_watched_date AS waited
    FROM audit_log
    GROUP BY household_id, server, item_type, local_id, new_watched_date
), listed AS (
    SELECT household_id, server, count(*) FILTER (waited >= 0) AS plays,
           count(*) FILTER (waited < 0) AS future_dated,
           list(waited ORDER BY waited) FILTER (waited >= 0) AS waits
    FROM lags
    GROUP BY ALL
)
SELECT household_id, server, plays, future_dated,
       waits[(plays * 50 + 99) // 100] AS p50_seconds,
       waits[(plays * 90 + 99) // 100] AS p90_seconds,
       waits[(plays * 99 + 99) // 100] AS p99_seconds,
       waits[plays] AS max_seconds
FROM listed
