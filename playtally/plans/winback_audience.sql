-- Lapsed players on the win-back list of 2026-12-07 or of the week before, and who is in the control group.
, times AS (SELECT unnest([TIMESTAMP '2026-12-07 00:00:00', TIMESTAMP '2026-11-30 00:00:00']) AS t),
seen AS (
  SELECT t, user_id, max(event_time) AS last_seen
  FROM times JOIN scoped ON event_time < t AND received_time < t GROUP BY 1, 2
),
listed AS (
  SELECT t, user_id FROM seen
  WHERE epoch(t) - epoch(last_seen) >= 2592000 AND epoch(t) - epoch(last_seen) < 7776000
    AND NOT EXISTS (
      SELECT 1 FROM account_flags f
      WHERE f.user_id = seen.user_id AND f.flag IN ('bot', 'qa_tester', 'cheater', 'fraud_payer')
        AND timezone('UTC', f.flagged_at) <= t AND (f.revoked_at IS NULL OR timezone('UTC', f.revoked_at) > t))
)
SELECT l.user_id,
       CASE WHEN count(*) = 2 THEN 'kept' WHEN max(l.t) = TIMESTAMP '2026-12-07 00:00:00' THEN 'added' ELSE 'removed' END AS change,
       any_value(s.last_seen) AS last_seen,
       CAST('0x' || substr(md5(CAST(l.user_id AS VARCHAR)), 1, 8) AS BIGINT) % 10 = 0 AS control
FROM listed l JOIN seen s ON s.user_id = l.user_id AND s.t = TIMESTAMP '2026-12-07 00:00:00'
GROUP BY l.user_id
