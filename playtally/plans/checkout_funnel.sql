-- Orders started per day and platform: completed within 15 minutes, later, or never.
, st AS (SELECT order_id, min(event_time) AS started, first(user_id ORDER BY event_time, user_id) AS user_id
         FROM scoped WHERE event_name = 'payment_started' AND order_id IS NOT NULL GROUP BY 1),
po AS (
  SELECT st.order_id, st.started, st.user_id,
         bool_or(epoch(c.event_time) - epoch(st.started) BETWEEN 0 AND 900) AS in_time,
         bool_or(epoch(c.event_time) - epoch(st.started) > 900) AS late
  FROM st LEFT JOIN (SELECT order_id, event_time FROM scoped
                     WHERE event_name = 'payment_completed' AND order_id IS NOT NULL) c ON c.order_id = st.order_id
  GROUP BY 1, 2, 3
)
SELECT date, platform, checkouts, completed, completed_late, checkouts - completed - completed_late AS abandoned,
       completed / checkouts AS completion_rate
FROM (
  SELECT CAST(po.started AS DATE) AS date, u.platform, count(*) AS checkouts,
         count(*) FILTER (WHERE in_time) AS completed,
         count(*) FILTER (WHERE NOT coalesce(in_time, FALSE) AND late) AS completed_late
  FROM po LEFT JOIN users u ON u.user_id = po.user_id
  GROUP BY 1, 2
)
