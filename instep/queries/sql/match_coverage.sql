-- uses: keyed_copies
SELECT household_id, server, item_type, key_tier,
       count(*) AS copies,
       count(*) FILTER (holders > 1) AS matched,
       count(*) FILTER (holders = 1 AND watched_date > 0) AS stranded_plays,
       count(*) FILTER (holders > 1) / count(*) AS matched_share
FROM (
    SELECT *, count(DISTINCT server) OVER (
        PARTITION BY household_id, item_type, match_key) AS holders
    FROM keyed_copies
)
GROUP BY ALL
