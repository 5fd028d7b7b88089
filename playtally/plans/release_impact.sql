-- Each released build against other versions on its platform, in the 14 days from its release.
, rows_of AS (
  SELECT b.build_number, w.user_id, w.app_version = b.app_version AS new, w.event_name, w.result, w.amount
  FROM app_builds b JOIN win w
    ON w.platform = b.platform AND epoch(w.event_time) >= epoch(b.released_at) AND epoch(w.event_time) < epoch(b.released_at) + 1209600
  WHERE b.channel = 'prod' AND w.app_version <> 'dashboards_test'
    AND w.user_id NOT IN (SELECT user_id FROM account_flags WHERE flag IN ('bot', 'qa_tester') AND revoked_at IS NULL)
),
side AS (
  SELECT build_number, new, count(DISTINCT user_id) AS players, count(*) FILTER (WHERE event_name = 'battle_finish') AS battles,
         count(*) FILTER (WHERE event_name = 'battle_finish' AND result = 'win') AS wins,
         CAST(coalesce(sum(amount) FILTER (WHERE event_name = 'payment_completed'), 0) AS DOUBLE) AS revenue
  FROM rows_of GROUP BY 1, 2
)
SELECT b.build_number, b.app_version, b.platform, timezone('UTC', b.released_at) AS released_at,
       coalesce(n.players, 0) AS players_new, coalesce(o.players, 0) AS players_old,
       coalesce(n.players, 0) / a.players AS adoption,
       n.battles / n.players AS battles_per_player_new, o.battles / o.players AS battles_per_player_old,
       n.wins / nullif(n.battles, 0) AS win_rate_new, o.wins / nullif(o.battles, 0) AS win_rate_old,
       n.revenue / n.players AS revenue_per_player_new, o.revenue / o.players AS revenue_per_player_old
FROM app_builds b
LEFT JOIN (SELECT * FROM side WHERE new) n ON n.build_number = b.build_number
LEFT JOIN (SELECT * FROM side WHERE NOT new) o ON o.build_number = b.build_number
LEFT JOIN (SELECT build_number, count(DISTINCT user_id) AS players FROM rows_of GROUP BY 1) a ON a.build_number = b.build_number
WHERE b.channel = 'prod'
