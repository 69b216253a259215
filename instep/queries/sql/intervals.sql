SELECT household_id, started_at,
       coalesce(sync_interval_mins, 5) AS sync_mins,
       coalesce(full_sync_interval_mins, 360) AS full_mins,
       sync_mins BETWEEN 5 AND 1439 AS sync_ok,
       full_mins BETWEEN 30 AND 1439 AS full_ok,
       CASE WHEN sync_ok AND full_ok THEN full_mins % sync_mins = 0 END AS divisible
FROM households
