-- Players seen again on or after day 1, 7 and 30 of their install date.
SELECT CAST(u.install_time AS DATE) AS install_date, u.platform, count(*) AS users,
       count(*) FILTER (WHERE l.last_date >= CAST(u.install_time AS DATE) + 1) AS back_d1,
       count(*) FILTER (WHERE l.last_date >= CAST(u.install_time AS DATE) + 7) AS back_d7,
       count(*) FILTER (WHERE l.last_date >= CAST(u.install_time AS DATE) + 30) AS back_d30
FROM users u LEFT JOIN (SELECT user_id, CAST(max(event_time) AS DATE) AS last_date FROM scoped GROUP BY 1) l
  ON l.user_id = u.user_id
GROUP BY 1, 2
