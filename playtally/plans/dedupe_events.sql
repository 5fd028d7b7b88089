-- One row per distinct raw row.
SELECT DISTINCT event_id, user_id, event_time, received_time, event_name, app_version, parameters FROM evt
