-- Hourly activity of accounts flagged as bots (flag in force), rows at most two hours late.
SELECT date_trunc('hour', s.event_time) AS hour, count(DISTINCT s.user_id) AS flagged_users, count(*) AS events
FROM scoped s
WHERE epoch(s.received_time) - epoch(s.event_time) <= 7200
  AND s.user_id IN (SELECT user_id FROM account_flags WHERE flag = 'bot' AND revoked_at IS NULL)
GROUP BY 1
