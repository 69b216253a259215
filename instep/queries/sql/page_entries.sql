-- Every element of every page's Items, with its provider ids under lower-case keys.
-- uses: page_documents
SELECT *, map([lower(provider) FOR provider IN json_keys(item, '$.ProviderIds')],
              json_extract_string(item, '$.ProviderIds.*')) AS providers
FROM (
    SELECT fetch_id, start_index,
           (generate_subscripts(items, 1) - 1)::INT AS item_no, unnest(items) AS item
    FROM (SELECT *, json_extract(doc, '$.Items[*]') AS items FROM page_documents)
)
