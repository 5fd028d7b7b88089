-- Rolling-day cohort retention; cohort_size is the largest segment row per install date and campaign.
SELECT install_date, day, platform, country, app_version, utm_campaign,
       max(retained_users) OVER (PARTITION BY install_date, utm_campaign) AS cohort_size, retained_users
FROM ({retained_by_day})
