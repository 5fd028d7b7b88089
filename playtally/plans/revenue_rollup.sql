-- Revenue, payments and payers by month, platform and country with every subtotal.
SELECT month_start, platform, country, CAST(coalesce(sum(amount), 0) AS DECIMAL(19, 4)) AS revenue,
       count(*) AS payments, count(DISTINCT user_id) AS payers
FROM (SELECT CAST(date_trunc('month', s.event_time) AS DATE) AS month_start, u.platform, u.country, s.amount, s.user_id
      FROM scoped s LEFT JOIN users u ON u.user_id = s.user_id WHERE s.event_name = 'payment_completed')
GROUP BY CUBE (month_start, platform, country)
