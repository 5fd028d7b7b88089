-- Refund rate and refunded dollars per store, product and purchase month, sandbox and pending left out.
SELECT store, product_sku, month_start, receipts, refunds, refunds / receipts AS refund_rate,
       CAST(CAST(micros AS DECIMAL(38, 0)) / 1000000 AS DECIMAL(18, 6)) AS refunded_usd
FROM (
  SELECT store, product_sku, CAST(date_trunc('month', purchase_time) AS DATE) AS month_start,
         count(*) AS receipts, count(*) FILTER (WHERE status = 'refunded') AS refunds,
         coalesce(sum(price_usd_micros) FILTER (WHERE status = 'refunded'), 0) AS micros
  FROM current_receipts
  WHERE NOT is_sandbox AND status IN ('purchased', 'refunded')
  GROUP BY 1, 2, 3
)
