WITH lists AS (
    SELECT *, CASE WHEN json_valid(users_json) THEN users_json::JSON END AS doc FROM media_servers
), searched AS (
    SELECT *,
           json_type(doc) = 'ARRAY'
               AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$[*]')) AS sound,
           list_filter(json_extract(doc, '$[*]'),
                       lambda entry: (entry ->> 'Name') = user_name)[1] AS hit
    FROM lists
)
SELECT household_id, server,
       CASE WHEN sound IS NOT TRUE THEN 'bad_list' WHEN hit IS NULL THEN 'not_found' ELSE 'ok' END
           AS outcome,
       CASE WHEN outcome = 'ok' THEN coalesce(hit ->> 'Id', '') END AS user_id
FROM searched
