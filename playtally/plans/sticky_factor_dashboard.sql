-- Daily players as a percentage of the calendar month's players, per segment.
SELECT d.date, d.utm_campaign, d.platform, d.country, d.app_version, d.dau,
       CAST(coalesce(m.mau, 0) AS BIGINT) AS mau,
       CASE WHEN m.mau > 0 THEN round_even(d.dau * 100.0 / m.mau * 100, 0) / 100 END AS sticky_dau_mau
FROM ({dau_dashboard}) d
LEFT JOIN ({mau_dashboard}) m
  ON CAST(date_trunc('month', d.date) AS DATE) = m.month_start AND d.utm_campaign = m.utm_campaign
 AND d.platform = m.platform AND d.country = m.country AND d.app_version = m.app_version
