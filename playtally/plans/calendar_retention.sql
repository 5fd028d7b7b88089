-- Day-1/7/30 calendar-date retention per install date and platform.
, act AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS date FROM scoped)
SELECT install_date, platform, count(*) AS users,
       count(*) FILTER (WHERE d1) AS d1, count(*) FILTER (WHERE d7) AS d7, count(*) FILTER (WHERE d30) AS d30,
       count(*) FILTER (WHERE d1) / count(*) AS d1_rate
FROM (
  SELECT u.user_id, CAST(u.install_time AS DATE) AS install_date, u.platform,
         coalesce(bool_or(a.date = CAST(u.install_time AS DATE) + 1), FALSE) AS d1,
         coalesce(bool_or(a.date = CAST(u.install_time AS DATE) + 7), FALSE) AS d7,
         coalesce(bool_or(a.date = CAST(u.install_time AS DATE) + 30), FALSE) AS d30
  FROM users u LEFT JOIN act a ON a.user_id = u.user_id
  GROUP BY 1, 2, 3
) GROUP BY 1, 2
