-- uses: attempts
WITH sent AS (
    SELECT DISTINCT household_id, server, item_type, local_id, sent_second AS change_date,
           watched_date AS new_watched_date, ok
    FROM attempts
    WHERE ok
), audited AS (
    SELECT household_id, server, item_type, local_id, change_date, new_watched_date,
           count(*) AS times
    FROM audit_log
    GROUP BY ALL
)
SELECT household_id, server, item_type,
       count(*) FILTER (ok AND times > 0) AS matched,
       count(*) FILTER (times IS NULL) AS unaudited,
       count(*) FILTER (ok IS NULL) AS unexplained,
       count(*) FILTER (times > 1) AS audited_twice
FROM sent
FULL JOIN audited USING (household_id, server, item_type, local_id, change_date, new_watched_date)
WHERE change_date BETWEEN (SELECT min(sent_second) FROM attempts)
                      AND (SELECT max(change_date) FROM audit_log)
GROUP BY ALL
