-- Each player's first in-scope row in arrival order (received_time, then event_id).
SELECT user_id, received_time AS first_received_time, event_time, event_name, app_version
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_time, event_id) AS rk FROM scoped)
WHERE rk = 1
