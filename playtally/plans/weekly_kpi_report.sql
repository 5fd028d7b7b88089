-- Weekly players, installs, activity and revenue, counted from the event log itself.
, wk AS (
  SELECT CAST(date_trunc('week', event_time) AS DATE) AS week_start, count(DISTINCT user_id) AS players, count(*) AS events,
         count(*) FILTER (WHERE event_name = 'battle_finish') AS battles,
         count(*) FILTER (WHERE event_name = 'payment_completed') AS payments,
         CAST(coalesce(sum(amount) FILTER (WHERE event_name = 'payment_completed'), 0) AS DECIMAL(19, 4)) AS revenue
  FROM scoped GROUP BY 1
),
ins AS (SELECT CAST(date_trunc('week', install_time) AS DATE) AS week_start, count(*) AS installs FROM users GROUP BY 1)
SELECT w.week_start, w.players, coalesce(ins.installs, 0) AS installs, w.events, w.battles, w.payments, w.revenue,
       CAST(w.revenue AS DOUBLE) / w.players AS revenue_per_player,
       w.players / b.players - 1 AS players_change,
       CAST(w.revenue AS DOUBLE) / nullif(CAST(b.revenue AS DOUBLE), 0) - 1 AS revenue_change
FROM wk w
LEFT JOIN ins ON ins.week_start = w.week_start
LEFT JOIN wk b ON b.week_start = w.week_start - 7
