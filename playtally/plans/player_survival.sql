-- Share of each campaign's players who still play after each day since install, by the product-limit rule.
, lives AS (
  SELECT u.utm_campaign,
         floor((epoch(TIMESTAMP '2027-01-01 00:00:00') - epoch(l.last_seen)) / 86400) >= 14 AS ended,
         CAST(floor((epoch(l.last_seen) - epoch(u.install_time)) / 86400) AS BIGINT) AS lifetime
  FROM users u JOIN (SELECT user_id, max(event_time) AS last_seen FROM scoped GROUP BY 1) l ON l.user_id = u.user_id
),
days AS (
  SELECT utm_campaign, unnest(range(0, max(lifetime) + 1)) AS day FROM lives GROUP BY 1
),
risk AS (
  SELECT d.utm_campaign, d.day, count(*) AS at_risk,
         count(*) FILTER (WHERE l.lifetime = d.day AND l.ended) AS stopped
  FROM days d JOIN lives l ON l.utm_campaign = d.utm_campaign AND l.lifetime >= d.day
  GROUP BY 1, 2
)
SELECT utm_campaign, day, at_risk, stopped,
       product(1 - CAST(stopped AS DOUBLE) / at_risk) OVER (PARTITION BY utm_campaign ORDER BY day) AS survival
FROM risk
