-- Daily players against distinct players of the trailing 30 dates, for every date.
, act AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS date FROM scoped),
cal AS (SELECT CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d FROM act)
SELECT date, dau, mau_30, CASE WHEN mau_30 > 0 THEN dau / mau_30 END AS stickiness
FROM (
  SELECT c.d AS date,
         CAST(count(DISTINCT a.user_id) FILTER (WHERE a.date = c.d) AS BIGINT) AS dau,
         CAST(count(DISTINCT a.user_id) AS BIGINT) AS mau_30
  FROM cal c LEFT JOIN act a ON a.date BETWEEN c.d - 29 AND c.d
  GROUP BY 1
)
