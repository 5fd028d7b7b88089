-- No-jokers A/B readout per arm.
, hrs AS (SELECT DISTINCT user_id, date_trunc('hour', event_time) AS h FROM scoped),
ret AS (
  SELECT h.user_id,
         bool_or(floor((epoch(h.h) - epoch(date_trunc('hour', u.install_time))) / 86400) = 1) AS r1,
         bool_or(floor((epoch(h.h) - epoch(date_trunc('hour', u.install_time))) / 86400) = 7) AS r7
  FROM hrs h JOIN users u ON u.user_id = h.user_id GROUP BY 1
),
pay AS (
  SELECT user_id, count(*) FILTER (WHERE event_name = 'payment_completed') AS payments,
         sum(amount) FILTER (WHERE event_name = 'payment_completed') AS revenue,
         count(*) FILTER (WHERE event_name = 'battle_finish') AS battles
  FROM scoped GROUP BY 1
)
SELECT u.ab_jockers AS arm, count(*) AS users,
       count(*) FILTER (WHERE ret.r1) AS retained_d1, count(*) FILTER (WHERE ret.r7) AS retained_d7,
       count(*) FILTER (WHERE pay.payments > 0) AS payers,
       CAST(coalesce(sum(pay.revenue), 0) AS DECIMAL(19, 4)) AS revenue,
       CAST(coalesce(sum(pay.revenue), 0) AS DOUBLE) / count(*) AS arpu,
       coalesce(sum(pay.battles), 0) / count(*) AS battles_per_user
FROM users u LEFT JOIN ret ON ret.user_id = u.user_id LEFT JOIN pay ON pay.user_id = u.user_id
GROUP BY 1
