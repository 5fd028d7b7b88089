-- Distinct in-scope players per date, rows at most two days late.
SELECT CAST(event_time AS DATE) AS date, count(DISTINCT user_id) AS dau
FROM scoped WHERE epoch(received_time) - epoch(event_time) <= 172800
GROUP BY 1
