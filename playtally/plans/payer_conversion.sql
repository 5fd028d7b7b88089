-- Share of each install cohort making a first purchase within 1, 7 and 30 days.
SELECT CAST(u.install_time AS DATE) AS install_date, u.platform, count(*) AS users,
       count(*) FILTER (WHERE epoch(f.first_paid) - epoch(u.install_time) < 86400) AS payers_d1,
       count(*) FILTER (WHERE epoch(f.first_paid) - epoch(u.install_time) < 604800) AS payers_d7,
       count(*) FILTER (WHERE epoch(f.first_paid) - epoch(u.install_time) < 2592000) AS payers_d30,
       count(*) FILTER (WHERE epoch(f.first_paid) - epoch(u.install_time) < 604800) / count(*) AS conversion_d7
FROM users u LEFT JOIN (SELECT user_id, min(event_time) AS first_paid FROM scoped
                        WHERE event_name = 'payment_completed' GROUP BY 1) f ON f.user_id = u.user_id
GROUP BY 1, 2
