-- From each household's first POST, hop to the first one at least 30 seconds later.
-- uses: posts
WITH RECURSIVE moments AS (
    SELECT household_id, epoch_us(ts) AS micros, min(call_id) AS call_id FROM posts GROUP BY ALL
), chain AS (
    SELECT household_id, min(micros) AS micros FROM moments GROUP BY ALL
    UNION ALL
    SELECT household_id, min(moments.micros)
    FROM chain JOIN moments USING (household_id)
    WHERE moments.micros >= chain.micros + 30000000
    GROUP BY ALL
)
FROM moments SEMI JOIN chain USING (household_id, micros)
