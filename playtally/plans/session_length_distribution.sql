-- Sessions, players and total seconds per platform and session-length bucket.
SELECT platform, bucket, count(*) AS sessions, count(DISTINCT user_id) AS users,
       CAST(sum(session_duration_seconds) AS BIGINT) AS total_seconds
FROM (
  SELECT *, CASE WHEN session_duration_seconds BETWEEN 1 AND 59 THEN '1-59s'
                 WHEN session_duration_seconds BETWEEN 60 AND 299 THEN '60-299s'
                 WHEN session_duration_seconds BETWEEN 300 AND 899 THEN '300-899s'
                 WHEN session_duration_seconds BETWEEN 900 AND 1799 THEN '900-1799s'
                 WHEN session_duration_seconds BETWEEN 1800 AND 3599 THEN '1800-3599s'
                 WHEN session_duration_seconds >= 3600 THEN '3600s+' END AS bucket
  FROM ({session_duration})
) GROUP BY 1, 2
