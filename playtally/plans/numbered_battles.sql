-- Finished battles of registration-scoped players, numbered per player, with the abandonment flag.
SELECT user_id, event_time, utm_campaign, platform, country, app_version, battle_number, result,
       CAST(CASE WHEN battle_number >= 3 AND wins < 10 AND loses < 10 THEN 1 ELSE 0 END AS INTEGER) AS leaved
FROM (
  SELECT w.user_id, w.event_time, u.utm_campaign, u.platform, u.country, u.app_version, w.result,
         CAST(row_number() OVER (PARTITION BY w.user_id ORDER BY {row_order_w}) AS BIGINT) AS battle_number,
         len(list_filter(coalesce(w.round_results, []::BOOLEAN[]), lambda r: r)) AS wins,
         len(list_filter(coalesce(w.round_results, []::BOOLEAN[]), lambda r: NOT r)) AS loses
  FROM win w JOIN reg_users u ON u.user_id = w.user_id
  WHERE w.event_name = 'battle_finish'
)
