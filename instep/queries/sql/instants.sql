-- Every valid play date in the pages and the feed, with its epoch microsecond and watched_date.
-- uses: page_entries
WITH texts AS (
    SELECT item ->> '$.UserData.LastPlayedDate' AS written FROM page_entries
    UNION
    SELECT user_data.last_played_date FROM item_feed
), split AS (
    SELECT written, regexp_extract(
        written,
        '^(\d{4}-\d\d-\d\d)T([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d+))?'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))$',
        ['d', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) AS p
    FROM texts
), timed AS (
    SELECT written,
           coalesce(try_cast(p.sign || p.zone_h AS INT) * 60
                    + try_cast(p.sign || p.zone_m AS INT), 0) AS zone_minutes,
           (try_cast(p.d AS DATE) - DATE '1970-01-01')::BIGINT * 86400 + try_cast(p.h AS INT) * 3600
               + (try_cast(p.m AS INT) - zone_minutes) * 60 + try_cast(p.s AS INT) AS whole,
           whole * 1000000 + rpad(p.fraction, 6, '0')::INT AS played_at
    FROM split
)
SELECT written, played_at,
       CASE WHEN played_at = -62135596800000000 THEN 0 ELSE whole END AS played_second
FROM timed
WHERE played_at IS NOT NULL
