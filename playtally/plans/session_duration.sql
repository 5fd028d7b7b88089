-- Sessions under the two-gap rule, longer than 0 s, per player.
SELECT user_id, install_date, platform, country, app_version, utm_campaign, session_number,
       session_duration_seconds, events_in_session
FROM (
  SELECT x.user_id, CAST(u.install_time AS DATE) AS install_date, u.platform, u.country, u.app_version, u.utm_campaign,
         x.session_number,
         CAST(epoch(max(x.event_time)) - epoch(min(x.event_time)) AS BIGINT) AS session_duration_seconds,
         count(*) AS events_in_session
  FROM (
    SELECT user_id, event_time,
           CAST(sum(is_new) OVER (PARTITION BY user_id ORDER BY {row_order}
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_number
    FROM (
      SELECT *,
             CASE WHEN p1 IS NULL
                    OR ((floor(epoch(event_time) / 60) - floor(epoch(p1) / 60)) > 30
                        AND (floor(epoch(p1) / 60) - floor(epoch(p2) / 60)) < 30)
                  THEN 1 ELSE 0 END AS is_new
      FROM (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY {row_order}) AS p1,
                      lag(event_time, 2) OVER (PARTITION BY user_id ORDER BY {row_order}) AS p2
            FROM scoped)
    )
  ) x LEFT JOIN users u ON u.user_id = x.user_id
  GROUP BY 1, 2, 3, 4, 5, 6, 7
) WHERE session_duration_seconds > 0
