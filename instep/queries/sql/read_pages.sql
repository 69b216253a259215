-- The pages that each fetch reads, found by following its offsets until a page stops it.
-- uses: page_documents, scan_item_pages, instants
WITH RECURSIVE outlines AS (
    SELECT fetch_id, start_index, landed_at,
           coalesce(try_cast(doc ->> 'TotalRecordCount' AS BIGINT), 0) AS total,
           coalesce(bool_or(corrupt), false) AS corrupt,
           count(local_id) AS listed,
           last(coalesce(played_at::HUGEINT, -1e30::HUGEINT) ORDER BY item_no) AS last_play
    FROM page_documents
    LEFT JOIN scan_item_pages USING (fetch_id, start_index)
    LEFT JOIN instants ON written = last_played_date
    GROUP BY ALL
), judged AS (
    SELECT outlines.*, page_size,
           since IS NOT NULL AND listed > 0 AND last_play < since::HUGEINT * 1000000 AS crosses,
           corrupt OR crosses OR listed < page_size OR start_index + listed >= total AS stops
    FROM outlines JOIN fetches USING (fetch_id)
), walk AS (
    FROM judged WHERE start_index = 0
    UNION
    SELECT judged.*
    FROM walk
    JOIN judged
      ON judged.fetch_id = walk.fetch_id AND judged.start_index = walk.start_index + walk.page_size
    WHERE NOT walk.stops
)
FROM walk
