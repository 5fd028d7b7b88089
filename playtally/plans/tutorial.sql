-- Registration and tutorial-step rows of registration-scoped players per install date, segment and step.
SELECT CAST(u.install_time AS DATE) AS install_date, u.platform, u.country, u.app_version, u.utm_campaign,
       w.event_name AS step_name,
       CASE WHEN w.event_name = 'registered' THEN -1
            ELSE try_cast(regexp_extract(w.step, '.*_0*([0-9]+)_.*', 1) AS INTEGER) END AS step,
       count(*) AS count
FROM win w JOIN reg_users u ON u.user_id = w.user_id
WHERE w.event_name IN ('tutorial', 'registered')
GROUP BY 1, 2, 3, 4, 5, 6, 7
