-- uses: inventory_counts, pending_counts, request_counts, trigger_counts
-- uses: request_latency_histogram, operation_stats
WITH plain AS (
    SELECT household_id, 'media_items_total' AS metric, server AS label_a, type_label AS label_b,
           item_count AS amount
    FROM inventory_counts
    UNION ALL
    SELECT household_id, 'media_items_fetched_timestamp_seconds', server, type_label, fetched_at
    FROM inventory_counts
    UNION ALL
    SELECT household_id, 'media_items_updated_userdata_total', server, type_label, pending
    FROM pending_counts
    UNION ALL
    SELECT household_id, if(metric = 'total', 'requests_total', 'requests_errors_total'),
           error_kind, url_path, requests
    FROM request_counts
    UNION ALL
    SELECT household_id, 'events_requests_total', event_source, '', received FROM trigger_counts
    UNION ALL
    SELECT household_id, 'events_request_errors_total', event_source, '', rejected
    FROM trigger_counts
    UNION ALL
    SELECT household_id, 'events_cooldown_phases_total', '', '', sum(cooldowns)
    FROM trigger_counts
    GROUP BY household_id
    UNION ALL
    SELECT household_id, 'database_query_errors_total', operation_name, '', errors
    FROM operation_stats
), histograms AS (
    SELECT *, 'requests_time_total' AS family, url_path AS label_a, status_code::TEXT AS label_b
    FROM request_latency_histogram
    UNION ALL BY NAME
    SELECT *, 'database_queries_time_total' AS family, operation_name AS label_a, '' AS label_b
    FROM operation_stats
    WHERE observed > 0
)
SELECT household_id, metric, label_a, label_b, '' AS le, amount::DOUBLE AS value
FROM plain
WHERE amount <> 0 OR starts_with(metric, 'media_')
UNION ALL
SELECT household_id,
       family || unnest(['_sum', '_count', '_bucket', '_bucket', '_bucket', '_bucket', '_bucket']),
       label_a, label_b,
       unnest(['', '', '0.75', '0.9', '0.95', '0.99', '+Inf']),
       unnest([sum_seconds, observed, le_075, le_090, le_095, le_099, observed])
FROM histograms
