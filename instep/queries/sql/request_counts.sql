-- uses: logged_requests
SELECT household_id, 'total' AS metric, '' AS error_kind, '' AS url_path, count(*) AS requests
FROM logged_requests
GROUP BY household_id
UNION ALL
SELECT household_id, 'errors', error_kind, url_path, count(*)
FROM logged_requests
WHERE error_kind IS NOT NULL
GROUP BY household_id, error_kind, url_path
