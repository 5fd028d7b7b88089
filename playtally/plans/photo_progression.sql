-- Per player and photo: seconds since the previous input row and battles won, bucketed by running photo count.
SELECT x.user_id, CAST(u.install_time AS DATE) AS install_date, u.utm_campaign, u.platform, u.country, u.app_version,
       x.photo_number, CAST(sum(x.delta) AS BIGINT) AS time_to_reach,
       CAST(count(*) FILTER (WHERE x.event_name = 'battle_finish') AS BIGINT) AS battles
FROM (
  SELECT user_id, event_name,
         CAST(sum(CASE WHEN event_name = 'new_photo' THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY {row_order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS photo_number,
         coalesce(CAST(epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY user_id ORDER BY {row_order})) AS BIGINT), 0) AS delta
  FROM scoped
  WHERE event_name = 'new_photo' OR (event_name = 'battle_finish' AND result = 'win')
) x LEFT JOIN users u ON u.user_id = x.user_id
GROUP BY 1, 2, 3, 4, 5, 6, 7
