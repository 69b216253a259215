SELECT request_id,
       regexp_replace(url, '([?&])api_key=[^&#]*', '\1api_key=REDACTED', 'g') AS safe_url,
       coalesce(contains(url, '?api_key=') OR contains(url, '&api_key='), false) AS had_key,
       CASE WHEN parts[-1] = 'Users' THEN 'users'
            WHEN parts[-3] = 'Users' AND parts[-2] <> '' AND parts[-1] = 'Items' THEN 'items'
            WHEN parts[-5] = 'Users' AND parts[-4] <> '' AND parts[-3] = 'Items'
                 AND parts[-2] <> '' AND parts[-1] = 'UserData' THEN 'user_data'
            WHEN parts[-4] = 'Users' AND parts[-3] <> '' AND parts[-2] = 'PlayedItems'
                 AND parts[-1] <> '' THEN 'played_items'
            ELSE 'other' END AS endpoint
FROM (
    SELECT DISTINCT request_id, url, string_split(regexp_extract(url, '^[^?#]*'), '/')[2:] AS parts
    FROM request_log
)
