-- uses: attempts
SELECT household_id, server, item_type, cycle_started_at, count(*) AS updates,
       count(*) FILTER (NOT ok) AS failed, min(watched_date) AS oldest_watched_date,
       NOT bool_and(ok) AS any_failed
FROM attempts
GROUP BY ALL
