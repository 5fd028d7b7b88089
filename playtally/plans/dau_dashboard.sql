-- Daily activity of registration-scoped players per date and segment, with installs and installer logins.
SELECT a.date, a.utm_campaign, a.platform, a.country, a.app_version, a.dau, a.paying_users, a.payments,
       a.total_revenue, a.total_events,
       CAST(coalesce(i.installs, 0) AS BIGINT) AS installs, CAST(coalesce(i.logins, 0) AS BIGINT) AS logins
FROM (
  SELECT CAST(w.event_time AS DATE) AS date, u.utm_campaign, u.platform, u.country, u.app_version,
         count(DISTINCT w.user_id) AS dau,
         count(DISTINCT CASE WHEN w.event_name = 'payment_completed' THEN w.user_id END) AS paying_users,
         CAST(count(*) FILTER (WHERE w.event_name = 'payment_completed') AS BIGINT) AS payments,
         CAST(coalesce(sum(w.amount) FILTER (WHERE w.event_name = 'payment_completed'), 0) AS DECIMAL(19, 4)) AS total_revenue,
         CAST(count(*) AS BIGINT) AS total_events
  FROM win w JOIN reg_users u ON u.user_id = w.user_id
  GROUP BY 1, 2, 3, 4, 5
) a
LEFT JOIN (
  SELECT CAST(u.install_time AS DATE) AS date, u.utm_campaign, u.platform, u.country, u.app_version,
         count(*) AS installs, count(l.user_id) AS logins
  FROM users u LEFT JOIN (SELECT DISTINCT user_id FROM scoped WHERE event_name = 'login') l ON l.user_id = u.user_id
  GROUP BY 1, 2, 3, 4, 5
) i ON a.date = i.date AND a.utm_campaign = i.utm_campaign AND a.platform = i.platform
   AND a.country = i.country AND a.app_version = i.app_version
