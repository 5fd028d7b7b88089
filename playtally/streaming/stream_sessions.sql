-- Gap sessions (consecutive rows at most 1,800 s apart), rows at most 30 minutes late.
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events
FROM (
  SELECT user_id, event_time,
         sum(CASE WHEN p IS NULL OR epoch(event_time) - epoch(p) > 1800 THEN 1 ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM (SELECT user_id, event_time, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS p
        FROM scoped WHERE epoch(received_time) - epoch(event_time) <= 1800)
) GROUP BY user_id, s
