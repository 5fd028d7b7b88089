-- Raw rows in the reporting window, not test builds, at or above the minimum version.
SELECT event_id, user_id, event_time, received_time, event_name, app_version, parameters FROM scoped
