-- Distinct registration-scoped players upgrading each heroine to each level, per segment.
SELECT u.utm_campaign, u.platform, u.country, u.app_version, w.final_level, w.heroine,
       count(DISTINCT w.user_id) AS upgrades
FROM win w JOIN reg_users u ON u.user_id = w.user_id
WHERE w.event_name = 'heroine_upgrade'
GROUP BY 1, 2, 3, 4, 5, 6
