-- Hourly players, rows, payments and revenue per payload platform and version, rows at most two hours late.
SELECT date_trunc('hour', event_time) AS hour,
       CASE WHEN platform > '' THEN platform ELSE 'other' END AS platform, app_version,
       count(DISTINCT user_id) AS active_users, count(*) AS events,
       count(*) FILTER (WHERE event_name = 'payment_completed') AS payments,
       CAST(coalesce(sum(amount) FILTER (WHERE event_name = 'payment_completed'), 0) AS DECIMAL(19, 4)) AS revenue
FROM scoped WHERE epoch(received_time) - epoch(event_time) <= 7200
GROUP BY 1, 2, 3
