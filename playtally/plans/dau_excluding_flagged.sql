-- Daily players with bot and tester flags in force that date taken out.
, act AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS date FROM scoped),
fl AS (SELECT user_id, timezone('UTC', flagged_at) AS flagged_at, timezone('UTC', revoked_at) AS revoked_at
       FROM account_flags WHERE flag IN ('bot', 'qa_tester')),
fd AS (SELECT DISTINCT a.user_id, a.date FROM act a JOIN fl ON fl.user_id = a.user_id
         AND fl.flagged_at < CAST(a.date + 1 AS TIMESTAMP)
         AND (fl.revoked_at IS NULL OR fl.revoked_at > CAST(a.date AS TIMESTAMP)))
SELECT a.date, u.platform, count(*) AS dau, count(fd.user_id) AS flagged_users, count(*) - count(fd.user_id) AS clean_dau
FROM act a LEFT JOIN users u ON u.user_id = a.user_id
LEFT JOIN fd ON fd.user_id = a.user_id AND fd.date = a.date
GROUP BY 1, 2
