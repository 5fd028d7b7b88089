-- Client payment events against store receipts by order id, each order classified.
SELECT coalesce(c.order_id, s.order_id) AS order_id,
       CAST(coalesce(c.event_rows, 0) AS BIGINT) AS event_rows,
       c.event_amount, s.receipt_id, s.status AS receipt_status, s.usd AS receipt_usd,
       CASE WHEN s.order_id IS NULL THEN 'no_receipt'
            WHEN coalesce(c.event_rows, 0) = 0 THEN 'no_event'
            WHEN s.status = 'refunded' THEN 'refunded'
            WHEN c.event_amount IS NULL OR c.event_amount <> s.usd THEN 'mismatch'
            ELSE 'matched' END AS outcome
FROM (SELECT order_id, count(*) AS event_rows, max(amount) AS event_amount
      FROM evt WHERE event_name = 'payment_completed' AND order_id IS NOT NULL GROUP BY 1) c
FULL JOIN (
  SELECT order_id, receipt_id, status, CAST(CAST(price_usd_micros AS DECIMAL(38, 0)) / 1000000 AS DECIMAL(18, 6)) AS usd
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY purchase_time DESC, receipt_id) AS rk
        FROM current_receipts WHERE order_id IS NOT NULL)
  WHERE rk = 1
) s ON c.order_id = s.order_id
