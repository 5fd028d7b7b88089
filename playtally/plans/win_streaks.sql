-- Per player: battles, wins, longest and current winning streak.
, b AS (SELECT DISTINCT user_id, event_time, event_id, received_time, event_name, app_version, parameters, result
        FROM scoped WHERE event_name = 'battle_finish'),
g AS (SELECT user_id, coalesce(result = 'win', FALSE) AS win,
             sum(CASE WHEN coalesce(result = 'win', FALSE) THEN 0 ELSE 1 END)
               OVER (PARTITION BY user_id ORDER BY {row_order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM b),
r AS (SELECT user_id, run, count(*) AS n, count(*) FILTER (WHERE win) AS wins FROM g GROUP BY 1, 2)
SELECT user_id, CAST(sum(n) AS BIGINT) AS battles, CAST(sum(wins) AS BIGINT) AS wins,
       CAST(max(wins) AS BIGINT) AS longest_streak, CAST(arg_max(wins, run) AS BIGINT) AS current_streak
FROM r GROUP BY 1
