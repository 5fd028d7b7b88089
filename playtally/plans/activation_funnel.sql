-- Ordered funnel from registration to first purchase, each step within seven days of the first.
, st AS (
  SELECT user_id, {'t': event_time, 'id': event_id} AS p,
         CASE WHEN event_name = 'registered' THEN 1
              WHEN event_name = 'tutorial' AND try_cast(regexp_extract(step, '.*_0*([0-9]+)_.*', 1) AS INTEGER) = 8 THEN 2
              WHEN event_name = 'battle_finish' AND result = 'win' THEN 3
              WHEN event_name = 'heroine_upgrade' THEN 4
              WHEN event_name = 'payment_completed' THEN 5 END AS k
  FROM scoped
),
s1 AS (SELECT user_id, min(p) AS p, min(p.t) AS start FROM st WHERE k = 1 GROUP BY 1),
s2 AS (SELECT st.user_id, min(st.p) AS p, any_value(start) AS start FROM st JOIN s1 ON s1.user_id = st.user_id AND k = 2 AND st.p > s1.p GROUP BY 1),
s3 AS (SELECT st.user_id, min(st.p) AS p, any_value(start) AS start FROM st JOIN s2 ON s2.user_id = st.user_id AND k = 3 AND st.p > s2.p GROUP BY 1),
s4 AS (SELECT st.user_id, min(st.p) AS p, any_value(start) AS start FROM st JOIN s3 ON s3.user_id = st.user_id AND k = 4 AND st.p > s3.p GROUP BY 1),
s5 AS (SELECT st.user_id, min(st.p) AS p, any_value(start) AS start FROM st JOIN s4 ON s4.user_id = st.user_id AND k = 5 AND st.p > s4.p GROUP BY 1),
reached AS (
  SELECT u.platform, x.step, epoch(x.p.t) - epoch(x.start) AS seconds
  FROM (SELECT 1 AS step, * FROM s1 UNION ALL SELECT 2, * FROM s2 UNION ALL SELECT 3, * FROM s3
        UNION ALL SELECT 4, * FROM s4 UNION ALL SELECT 5, * FROM s5) x
  JOIN users u ON u.user_id = x.user_id
  WHERE epoch(x.p.t) - epoch(x.start) <= 604800
)
SELECT g.platform, g.step, count(r.step) AS users, count(r.step) / any_value(g.n) AS share, median(r.seconds) AS median_seconds
FROM (SELECT platform, n, unnest([1, 2, 3, 4, 5]) AS step
      FROM (SELECT platform, count(*) AS n FROM reached WHERE step = 1 GROUP BY 1)) g
LEFT JOIN reached r ON r.platform = g.platform AND r.step = g.step
GROUP BY 1, 2
