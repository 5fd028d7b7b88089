-- Direct event-to-event transitions within 30 minutes, identical rows taken once.
, d AS (SELECT DISTINCT user_id, event_time, event_id, received_time, event_name, app_version, parameters FROM scoped),
p AS (
  SELECT user_id, lag(event_name) OVER (PARTITION BY user_id ORDER BY {row_order}) AS from_event,
         event_name AS to_event,
         epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY user_id ORDER BY {row_order})) AS gap
  FROM d
)
SELECT from_event, to_event, count(*) AS transitions, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS share
FROM p WHERE gap IS NOT NULL AND gap <= 1800
GROUP BY 1, 2
