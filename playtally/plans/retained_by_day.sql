-- Distinct players per install date, rolling day since the install hour, and segment.
SELECT CAST(u.install_time AS DATE) AS install_date,
       CAST(floor((epoch(h.activity_hour) - epoch(date_trunc('hour', u.install_time))) / 86400) AS BIGINT) AS day,
       u.platform, u.country, u.app_version, u.utm_campaign,
       count(DISTINCT u.user_id) AS retained_users
FROM users u
JOIN (SELECT DISTINCT user_id, date_trunc('hour', event_time) AS activity_hour FROM scoped) h
  ON h.user_id = u.user_id AND h.activity_hour >= date_trunc('hour', u.install_time)
GROUP BY 1, 2, 3, 4, 5, 6
