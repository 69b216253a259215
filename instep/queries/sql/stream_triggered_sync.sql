-- uses: last_triggers, plan_all_updates over triggered_library
SELECT * EXCLUDE (name, series_name, micros)
FROM plan_all_updates_over_triggered_library JOIN last_triggers USING (household_id)
