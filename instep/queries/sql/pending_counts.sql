-- uses: configured_scopes, plan_all_updates
SELECT household_id, server, lower(item_type) AS type_label, count(local_id) AS pending
FROM configured_scopes LEFT JOIN plan_all_updates USING (household_id, server, item_type)
GROUP BY ALL
