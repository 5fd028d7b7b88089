-- User dimension: one row per player with an in-scope event.
SELECT user_id, install_time, platform, country, utm_campaign, ab_jockers, app_version FROM users
