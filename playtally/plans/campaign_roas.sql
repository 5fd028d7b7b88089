-- Installs, spend, cost per install and 30-day return on ad spend per campaign (lower-cased) and month.
, sp AS (SELECT DISTINCT spend_date, lower(utm_campaign) AS campaign, network, country, spend_usd, impressions, clicks,
                timezone('UTC', reported_at) AS reported_at FROM campaign_spend),
sp2 AS (SELECT *, max(reported_at) OVER (PARTITION BY spend_date, campaign, country) AS newest FROM sp),
money AS (SELECT campaign AS utm_campaign, CAST(date_trunc('month', spend_date) AS DATE) AS month_start,
                 CAST(sum(coalesce(spend_usd, 0)) AS DECIMAL(22, 2)) AS spend_usd
          FROM sp2 WHERE reported_at = newest GROUP BY 1, 2),
u2 AS (SELECT user_id, install_time, lower(utm_campaign) AS utm_campaign,
              CAST(date_trunc('month', install_time) AS DATE) AS month_start FROM users),
inst AS (SELECT utm_campaign, month_start, count(*) AS installs FROM u2 GROUP BY 1, 2),
rev AS (SELECT u2.utm_campaign, u2.month_start, sum(s.amount) AS revenue_d30
        FROM scoped s JOIN u2 ON u2.user_id = s.user_id
        WHERE s.event_name = 'payment_completed'
          AND epoch(s.event_time) - epoch(u2.install_time) BETWEEN 0 AND 2592000
        GROUP BY 1, 2),
allk AS (
  SELECT coalesce(i.utm_campaign, m.utm_campaign) AS utm_campaign, coalesce(i.month_start, m.month_start) AS month_start,
         CAST(coalesce(i.installs, 0) AS BIGINT) AS installs, CAST(coalesce(m.spend_usd, 0) AS DECIMAL(22, 2)) AS spend_usd
  FROM inst i FULL JOIN money m ON i.utm_campaign = m.utm_campaign AND i.month_start = m.month_start
)
SELECT a.utm_campaign, a.month_start, a.installs, a.spend_usd,
       CAST(coalesce(r.revenue_d30, 0) AS DECIMAL(19, 4)) AS revenue_d30,
       CASE WHEN a.installs > 0 THEN CAST(a.spend_usd AS DOUBLE) / a.installs END AS cpi,
       CASE WHEN a.spend_usd > 0 THEN CAST(coalesce(r.revenue_d30, 0) AS DOUBLE) / CAST(a.spend_usd AS DOUBLE) END AS roas_d30
FROM allk a LEFT JOIN rev r ON r.utm_campaign = a.utm_campaign AND r.month_start = a.month_start
