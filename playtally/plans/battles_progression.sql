-- Players reaching each battle number per install cohort, plus the battle 0 baseline.
SELECT CAST(u.install_time AS DATE) AS install_date, u.utm_campaign, u.platform, u.country, u.app_version,
       x.battle_number, count(DISTINCT x.user_id) AS users, CAST(sum(x.delta) AS BIGINT) AS time_to_reach
FROM (
  SELECT user_id,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY {row_order}) AS BIGINT) AS battle_number,
         coalesce(CAST(epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY user_id ORDER BY {row_order})) AS BIGINT), 0) AS delta
  FROM scoped WHERE event_name = 'battle_finish'
) x LEFT JOIN users u ON u.user_id = x.user_id
GROUP BY 1, 2, 3, 4, 5, 6
UNION ALL
SELECT CAST(install_time AS DATE), utm_campaign, platform, country, app_version,
       CAST(0 AS BIGINT), count(*), CAST(0 AS BIGINT)
FROM users GROUP BY 1, 2, 3, 4, 5
