-- Distinct players of each install cohort reaching each tutorial step.
, st AS (SELECT DISTINCT user_id, try_cast(regexp_extract(step, '.*_0*([0-9]+)_.*', 1) AS INTEGER) AS step
         FROM scoped WHERE event_name = 'tutorial'),
co AS (SELECT CAST(install_time AS DATE) AS install_date, count(*) AS cohort_users FROM users GROUP BY 1)
SELECT x.install_date, x.step, x.users, co.cohort_users, x.users / co.cohort_users AS share
FROM (SELECT CAST(u.install_time AS DATE) AS install_date, st.step, count(DISTINCT st.user_id) AS users
      FROM st JOIN users u ON u.user_id = st.user_id WHERE st.step IS NOT NULL GROUP BY 1, 2) x
JOIN co ON co.install_date = x.install_date
