-- Hourly players, payers, revenue and key event counts per platform and row version.
SELECT date_trunc('hour', s.event_time) AS time, u.platform, s.app_version,
       count(DISTINCT s.user_id) AS active_users,
       count(DISTINCT CASE WHEN s.event_name = 'payment_completed' THEN s.user_id END) AS paying_users,
       CAST(count(*) FILTER (WHERE s.event_name = 'payment_completed') AS BIGINT) AS payments,
       CAST(coalesce(sum(s.amount) FILTER (WHERE s.event_name = 'payment_completed'), 0) AS DECIMAL(19, 4)) AS total_revenue,
       CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(*) FILTER (WHERE s.event_name = 'login') AS BIGINT) AS login,
       CAST(count(*) FILTER (WHERE s.event_name = 'battle_start') AS BIGINT) AS battle_start,
       CAST(count(*) FILTER (WHERE s.event_name = 'battle_finish') AS BIGINT) AS battle_finish,
       CAST(count(*) FILTER (WHERE s.event_name = 'heroine_upgrade') AS BIGINT) AS heroine_upgrade,
       CAST(count(*) FILTER (WHERE s.event_name = 'new_video') AS BIGINT) AS new_video,
       CAST(count(*) FILTER (WHERE s.event_name = 'new_photo') AS BIGINT) AS new_photo,
       CAST(count(*) FILTER (WHERE s.event_name = 'battlepass_gain') AS BIGINT) AS battlepass_gain,
       CAST(count(*) FILTER (WHERE s.event_name = 'payment_started') AS BIGINT) AS payment_started,
       CAST(count(*) FILTER (WHERE s.event_name = 'payment_completed') AS BIGINT) AS payment_completed
FROM scoped s LEFT JOIN users u ON u.user_id = s.user_id
GROUP BY 1, 2, 3
