-- Events, battles and tutorial completion in each player's first 24 hours, per install cohort.
, fd AS (
  SELECT s.user_id, count(*) AS events,
         count(*) FILTER (WHERE s.event_name = 'battle_finish') AS battles,
         bool_or(s.event_name = 'tutorial' AND try_cast(regexp_extract(s.step, '.*_0*([0-9]+)_.*', 1) AS INTEGER) = 8) AS done
  FROM scoped s JOIN users u ON u.user_id = s.user_id
  WHERE s.event_time >= u.install_time AND epoch(s.event_time) - epoch(u.install_time) < 86400
  GROUP BY 1
)
SELECT CAST(u.install_time AS DATE) AS install_date, u.platform, count(*) AS users,
       CAST(coalesce(sum(fd.events), 0) AS BIGINT) AS events_day1,
       CAST(coalesce(sum(fd.battles), 0) AS BIGINT) AS battles_day1,
       count(*) FILTER (WHERE fd.done) AS tutorial_done,
       coalesce(sum(fd.events), 0) / count(*) AS avg_events_day1
FROM users u LEFT JOIN fd ON fd.user_id = u.user_id
GROUP BY 1, 2
