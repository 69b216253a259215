-- The distinct pages; doc is null unless the body is one JSON object.
SELECT DISTINCT fetch_id, start_index, landed_at,
       CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END
           AS doc
FROM item_pages
