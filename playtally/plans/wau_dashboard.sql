-- Weekly players, each under their most frequent version of the week.
SELECT d.week_start, u.platform, u.country, d.app_version, u.utm_campaign, count(*) AS wau
FROM (
  SELECT user_id, week_start, app_version FROM (
    SELECT user_id, week_start, app_version,
           row_number() OVER (PARTITION BY user_id, week_start ORDER BY n DESC, app_version) AS rk
    FROM (SELECT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week_start, app_version, count(*) AS n
          FROM scoped GROUP BY 1, 2, 3)
  ) WHERE rk = 1
) d LEFT JOIN users u ON u.user_id = d.user_id
GROUP BY 1, 2, 3, 4, 5
