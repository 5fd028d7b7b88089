-- Daily share of players on each client version, test builds excluded.
, r AS (SELECT DISTINCT CAST(event_time AS DATE) AS date, app_version, user_id FROM win WHERE app_version <> 'dashboards_test')
SELECT v.date, v.app_version, v.users, v.users / d.n AS share
FROM (SELECT date, app_version, count(*) AS users FROM r GROUP BY 1, 2) v
JOIN (SELECT date, count(DISTINCT user_id) AS n FROM r GROUP BY 1) d ON d.date = v.date
