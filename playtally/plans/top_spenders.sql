-- The hundred players with the highest revenue, ties to the smaller id.
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, user_id) AS INTEGER) AS rank,
       user_id, revenue, payments, first_payment, last_payment
FROM (
  SELECT user_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(19, 4)) AS revenue, count(*) AS payments,
         min(event_time) AS first_payment, max(event_time) AS last_payment
  FROM scoped WHERE event_name = 'payment_completed' GROUP BY 1
) WHERE revenue > 0
ORDER BY revenue DESC, user_id LIMIT 100
