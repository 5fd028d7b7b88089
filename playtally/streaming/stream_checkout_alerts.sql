-- Orders started but not completed within 15 minutes, rows at most one hour late.
, r AS (SELECT * FROM scoped WHERE epoch(received_time) - epoch(event_time) <= 3600 AND order_id IS NOT NULL),
st AS (SELECT order_id, user_id, event_time AS started_at, CASE WHEN platform > '' THEN platform ELSE 'other' END AS platform
       FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time, event_id) AS rk
             FROM r WHERE event_name = 'payment_started') WHERE rk = 1)
SELECT st.order_id, st.user_id, st.started_at, st.platform FROM st
WHERE NOT EXISTS (SELECT 1 FROM r c WHERE c.event_name = 'payment_completed' AND c.order_id = st.order_id
                    AND epoch(c.event_time) - epoch(st.started_at) BETWEEN 0 AND 900)
