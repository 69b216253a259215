-- uses: keyed_copies
WITH unsent AS (
    FROM keyed_copies ANTI JOIN (SELECT *, new_watched_date AS watched_date FROM audit_log)
    USING (household_id, server, item_type, local_id, watched_date)
    WHERE watched_date > 0
), titled AS (
    FROM audit_log LEFT JOIN keyed_copies USING (household_id, server, item_type, local_id)
)
SELECT audit_id, own.household_id, own.server, own.item_type, own.local_id, change_date,
       new_watched_date, own.name, own.series_name, own.match_key,
       count(other.server) OVER (PARTITION BY audit_id) AS origins,
       other.server AS origin_server, other.local_id AS origin_local_id, other.name AS origin_name
FROM titled own
LEFT JOIN unsent other
  ON other.household_id = own.household_id AND other.item_type = own.item_type
 AND other.match_key = own.match_key AND other.server <> own.server
 AND other.watched_date = own.new_watched_date
QUALIFY row_number() OVER (PARTITION BY audit_id ORDER BY other.server, other.local_id) = 1
