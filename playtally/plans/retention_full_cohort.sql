-- Rolling-day retention with the true size of each cohort at full segment grain.
SELECT r.install_date, r.day, r.platform, r.country, r.app_version, r.utm_campaign, c.cohort_size, r.retained_users
FROM ({retained_by_day}) r
JOIN (SELECT CAST(install_time AS DATE) AS install_date, platform, country, app_version, utm_campaign, count(*) AS cohort_size
      FROM users GROUP BY 1, 2, 3, 4, 5) c
  ON c.install_date = r.install_date AND c.platform = r.platform AND c.country = r.country
 AND c.app_version = r.app_version AND c.utm_campaign = r.utm_campaign
