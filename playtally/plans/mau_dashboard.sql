-- Monthly distinct players per month, user segment and the rows' own version.
SELECT CAST(date_trunc('month', s.event_time) AS DATE) AS month_start, u.platform, u.country, s.app_version,
       u.utm_campaign, count(DISTINCT s.user_id) AS mau
FROM scoped s LEFT JOIN users u ON u.user_id = s.user_id
GROUP BY 1, 2, 3, 4, 5
