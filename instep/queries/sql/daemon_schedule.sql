-- uses: intervals, posts
WITH RECURSIVE runs AS (
    SELECT *, epoch_us(started_at) AS began, began + 604800000000 AS ended
    FROM intervals WHERE divisible
), moments AS (
    SELECT household_id, epoch_us(ts) AS micros
    FROM posts JOIN runs USING (household_id)
    WHERE micros >= began AND micros < ended
), chain AS (
    SELECT household_id, min(micros) AS micros FROM moments GROUP BY ALL
    UNION ALL
    SELECT household_id, min(moments.micros)
    FROM chain JOIN moments USING (household_id)
    WHERE moments.micros >= chain.micros + 30000000
    GROUP BY ALL
), cycles AS (
    SELECT household_id, micros, if(micros = began, 'start', 'timer') AS cause
    FROM (SELECT *, unnest(range(began, ended, sync_mins::BIGINT * 60000000)) AS micros FROM runs)
    UNION ALL
    SELECT household_id, micros, 'trigger' FROM chain
)
SELECT household_id,
       row_number() OVER (
           PARTITION BY household_id ORDER BY micros, cause = 'trigger') - 1 AS cycle_no,
       started_at + to_microseconds(micros - began) AS begins_at, cause
FROM cycles JOIN runs USING (household_id)
QUALIFY cycle_no % (full_mins // sync_mins) = 0
