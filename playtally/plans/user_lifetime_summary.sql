-- One row per player: activity span, active days, sessions, battles, wins, payments and revenue.
, starts AS (
  SELECT user_id, sum(CASE WHEN p1 IS NULL
                             OR ((floor(epoch(event_time) / 60) - floor(epoch(p1) / 60)) > 30
                                 AND (floor(epoch(p1) / 60) - floor(epoch(p2) / 60)) < 30)
                           THEN 1 ELSE 0 END) AS sessions
  FROM (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY {row_order}) AS p1,
                  lag(event_time, 2) OVER (PARTITION BY user_id ORDER BY {row_order}) AS p2 FROM scoped)
  GROUP BY 1
),
totals AS (
  SELECT user_id, max(event_time) AS last_seen, count(*) AS events,
         count(DISTINCT CAST(event_time AS DATE)) AS active_days,
         count(*) FILTER (WHERE event_name = 'battle_finish') AS battles,
         count(*) FILTER (WHERE event_name = 'battle_finish' AND result = 'win') AS wins,
         count(*) FILTER (WHERE event_name = 'payment_completed') AS payments,
         CAST(coalesce(sum(amount) FILTER (WHERE event_name = 'payment_completed'), 0) AS DECIMAL(19, 4)) AS revenue
  FROM scoped GROUP BY 1
)
SELECT u.user_id, u.install_time AS first_seen, t.last_seen, t.events, t.active_days,
       CAST(s.sessions AS BIGINT) AS sessions, t.battles, t.wins, t.payments, t.revenue
FROM users u LEFT JOIN totals t ON t.user_id = u.user_id LEFT JOIN starts s ON s.user_id = u.user_id
