-- Players silent for at least 14 days at the end of the reporting window.
SELECT * FROM (
  SELECT u.user_id, u.platform, u.utm_campaign, l.last_seen,
         CAST(floor((epoch(TIMESTAMP '2027-01-01 00:00:00') - epoch(l.last_seen)) / 86400) AS BIGINT) AS days_inactive,
         CAST(floor((epoch(l.last_seen) - epoch(u.install_time)) / 86400) AS BIGINT) AS lifetime_days
  FROM users u JOIN (SELECT user_id, max(event_time) AS last_seen FROM scoped GROUP BY 1) l ON l.user_id = u.user_id
) WHERE days_inactive >= 14
