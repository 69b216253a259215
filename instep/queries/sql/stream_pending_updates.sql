-- uses: plan_all_updates over upsert_items
SELECT * EXCLUDE (name, series_name) FROM plan_all_updates_over_upsert_items
