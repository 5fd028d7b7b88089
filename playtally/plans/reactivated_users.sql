-- Each date's players split into new, returning and reactivated.
, act AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS date FROM scoped)
SELECT date, platform, count(*) AS dau,
       count(*) FILTER (WHERE kind = 'new') AS new_users,
       count(*) FILTER (WHERE kind = 'returning') AS returning_users,
       count(*) FILTER (WHERE kind = 'reactivated') AS reactivated_users
FROM (
  SELECT a.date, u.platform,
         CASE WHEN a.date = CAST(u.install_time AS DATE) THEN 'new'
              WHEN a.date - a.prev BETWEEN 1 AND 6 THEN 'returning'
              ELSE 'reactivated' END AS kind
  FROM (SELECT *, lag(date) OVER (PARTITION BY user_id ORDER BY date) AS prev FROM act) a
  LEFT JOIN users u ON u.user_id = a.user_id
) GROUP BY 1, 2
