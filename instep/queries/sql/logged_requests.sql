-- The distinct requests, with the path that labels them.
SELECT DISTINCT *,
       CASE WHEN url IS NULL OR error_kind = 'invalid_url' THEN 'unknown'
            ELSE regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)', 1)
       END AS url_path
FROM request_log
