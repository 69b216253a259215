-- uses: read_pages
SELECT fetches.*, floor(epoch_us(started_at) / 1e6)::BIGINT AS started_second,
       CASE WHEN error_kind IS NOT NULL THEN 'fetch_error'
            WHEN page_size NOT BETWEEN 25 AND 1000 OR item_type NOT IN ('Movie', 'Episode')
                THEN 'bad_options'
            WHEN corrupt THEN 'corrupt_page'
            WHEN stopped IS NOT TRUE THEN 'missing_page' END AS failure,
       CASE WHEN failure IS NULL THEN pages ELSE 0 END AS pages_read,
       ready_at
FROM fetches
LEFT JOIN (
    SELECT fetch_id, count(*) AS pages, bool_or(corrupt) AS corrupt, bool_or(stops) AS stopped,
           max(landed_at) AS ready_at
    FROM read_pages
    GROUP BY ALL
) USING (fetch_id)
