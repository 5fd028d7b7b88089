-- Peak open sessions at any instant of each hour (brute force over candidate instants).
, sg AS (
  SELECT user_id, session_number, min(event_time) AS s, max(event_time) AS e
  FROM (
    SELECT user_id, event_time,
           sum(CASE WHEN p1 IS NULL OR (floor(epoch(event_time) / 60) - floor(epoch(p1) / 60)) > 30 THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_id ORDER BY {row_order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_number
    FROM (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY {row_order}) AS p1 FROM scoped)
  ) GROUP BY 1, 2
),
hours AS (SELECT DISTINCT unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e), INTERVAL 1 HOUR)) AS h FROM sg),
inst AS (SELECT h, h AS x FROM hours UNION SELECT date_trunc('hour', s) AS h, s AS x FROM sg),
conc AS (SELECT i.h, i.x, count(sg.s) AS c FROM inst i LEFT JOIN sg ON sg.s <= i.x AND sg.e >= i.x GROUP BY 1, 2),
started AS (SELECT date_trunc('hour', s) AS h, count(*) AS n FROM sg GROUP BY 1)
SELECT c.h AS hour, CAST(max(c.c) AS BIGINT) AS peak, CAST(coalesce(max(st.n), 0) AS BIGINT) AS sessions_started
FROM conc c LEFT JOIN started st ON st.h = c.h
GROUP BY 1 HAVING max(c.c) > 0
