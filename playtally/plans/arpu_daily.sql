-- Daily revenue per active and per paying player, by platform.
SELECT date, platform, dau, payers, revenue, CAST(revenue AS DOUBLE) / dau AS arpdau,
       CASE WHEN payers > 0 THEN CAST(revenue AS DOUBLE) / payers END AS arppu
FROM (
  SELECT CAST(s.event_time AS DATE) AS date, u.platform, count(DISTINCT s.user_id) AS dau,
         count(DISTINCT CASE WHEN s.event_name = 'payment_completed' THEN s.user_id END) AS payers,
         CAST(coalesce(sum(s.amount) FILTER (WHERE s.event_name = 'payment_completed'), 0) AS DECIMAL(19, 4)) AS revenue
  FROM scoped s LEFT JOIN users u ON u.user_id = s.user_id GROUP BY 1, 2
)
