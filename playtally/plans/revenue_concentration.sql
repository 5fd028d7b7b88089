-- Share of each month's revenue from its top 1% of payers.
, pu AS (SELECT CAST(date_trunc('month', event_time) AS DATE) AS month_start, user_id, sum(amount) AS revenue
         FROM scoped WHERE event_name = 'payment_completed' GROUP BY 1, 2 HAVING sum(amount) > 0),
rk AS (SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY revenue DESC, user_id) AS rn,
              count(*) OVER (PARTITION BY month_start) AS payers FROM pu)
SELECT month_start, max(payers) AS payers, CAST(sum(revenue) AS DECIMAL(19, 4)) AS revenue,
       CAST(ceil(max(payers) / 100) AS BIGINT) AS top_payers,
       CAST(sum(revenue) FILTER (WHERE rn <= ceil(payers / 100)) AS DECIMAL(19, 4)) AS top_revenue,
       CAST(sum(revenue) FILTER (WHERE rn <= ceil(payers / 100)) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE) AS top_share
FROM rk GROUP BY 1
