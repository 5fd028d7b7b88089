-- Player features as known at each Monday.
, mondays AS (SELECT unnest(generate_series(TIMESTAMP '2026-02-02', TIMESTAMP '2026-12-28', INTERVAL 7 DAY)) AS s)
SELECT s AS snapshot_time, user_id, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS events,
       count(*) FILTER (WHERE event_name = 'battle_finish') AS battles,
       count(*) FILTER (WHERE event_name = 'payment_completed') AS payments,
       CAST(coalesce(sum(amount) FILTER (WHERE event_name = 'payment_completed'), 0) AS DECIMAL(19, 4)) AS revenue,
       count(*) FILTER (WHERE event_time >= s - INTERVAL 7 DAY) AS events_7d,
       count(*) FILTER (WHERE event_time >= s - INTERVAL 7 DAY AND event_name = 'battle_finish') AS battles_7d,
       count(DISTINCT CAST(event_time AS DATE)) FILTER (WHERE event_time >= s - INTERVAL 7 DAY) AS active_days_7d
FROM mondays JOIN scoped ON event_time < s AND received_time < s
GROUP BY 1, 2
