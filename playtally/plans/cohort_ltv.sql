-- Cumulative revenue and lifetime value per install cohort and campaign by day since install.
, pay AS (
  SELECT CAST(u.install_time AS DATE) AS install_date, u.utm_campaign,
         CAST(floor((epoch(s.event_time) - epoch(u.install_time)) / 86400) AS BIGINT) AS day, sum(s.amount) AS revenue
  FROM scoped s JOIN users u ON u.user_id = s.user_id
  WHERE s.event_name = 'payment_completed' AND s.amount IS NOT NULL
  GROUP BY 1, 2, 3
),
co AS (SELECT CAST(install_time AS DATE) AS install_date, utm_campaign, count(*) AS cohort_users FROM users GROUP BY 1, 2),
days AS (SELECT install_date, utm_campaign, unnest(range(0, max(day) + 1)) AS day FROM pay GROUP BY 1, 2)
SELECT d.install_date, d.utm_campaign, CAST(d.day AS BIGINT) AS day, co.cohort_users,
       CAST(coalesce(p.revenue, 0) AS DECIMAL(19, 4)) AS revenue,
       CAST(sum(coalesce(p.revenue, 0)) OVER (PARTITION BY d.install_date, d.utm_campaign ORDER BY d.day) AS DECIMAL(19, 4)) AS cumulative_revenue,
       CAST(sum(coalesce(p.revenue, 0)) OVER (PARTITION BY d.install_date, d.utm_campaign ORDER BY d.day) AS DOUBLE) / co.cohort_users AS ltv
FROM days d
LEFT JOIN pay p ON p.install_date = d.install_date AND p.utm_campaign = d.utm_campaign AND p.day = d.day
JOIN co ON co.install_date = d.install_date AND co.utm_campaign = d.utm_campaign
