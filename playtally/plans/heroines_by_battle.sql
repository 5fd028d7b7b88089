-- Distinct players fielding each heroine in their Nth battle start, per segment.
SELECT u.utm_campaign, u.platform, u.country, u.app_version, x.battle_number, x.heroine,
       count(DISTINCT x.user_id) AS users
FROM (
  SELECT user_id, battle_number,
         unnest(CASE WHEN len(coalesce(heroines, []::VARCHAR[])) > 0 THEN list_distinct(heroines) ELSE ['_none'] END) AS heroine
  FROM (SELECT user_id, heroines,
               CAST(row_number() OVER (PARTITION BY user_id ORDER BY {row_order}) AS BIGINT) AS battle_number
        FROM scoped WHERE event_name = 'battle_start')
) x LEFT JOIN users u ON u.user_id = x.user_id
GROUP BY 1, 2, 3, 4, 5, 6
