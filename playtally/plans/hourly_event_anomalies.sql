-- Hours whose volume departs from the same hour on the previous seven days.
, ph AS (SELECT date_trunc('hour', event_time) AS hour, count(*) AS events FROM scoped GROUP BY 1),
hrs AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM ph),
ser AS (SELECT h.hour, coalesce(ph.events, 0) AS events FROM hrs h LEFT JOIN ph ON ph.hour = h.hour),
st AS (
  SELECT s.hour, s.events, avg(p.events) AS baseline, stddev_pop(p.events) AS spread, count(*) AS n
  FROM ser s JOIN ser p
    ON p.hour IN (s.hour - INTERVAL 1 DAY, s.hour - INTERVAL 2 DAY, s.hour - INTERVAL 3 DAY, s.hour - INTERVAL 4 DAY,
                  s.hour - INTERVAL 5 DAY, s.hour - INTERVAL 6 DAY, s.hour - INTERVAL 7 DAY)
  GROUP BY 1, 2
)
SELECT hour, CAST(events AS BIGINT) AS events, baseline, spread,
       CASE WHEN spread > 0 THEN (events - baseline) / spread END AS z
FROM st
WHERE n = 7 AND ((spread > 0 AND abs(events - baseline) > 3 * spread) OR (spread = 0 AND events <> baseline))
