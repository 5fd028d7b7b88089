-- Daily finished battles, abandoned ones and the abandonment rate.
SELECT CAST(event_time AS DATE) AS date, count(*) AS battles, CAST(sum(leaved) AS BIGINT) AS abandoned,
       sum(leaved) / count(*) AS abandon_rate
FROM ({numbered_battles})
GROUP BY 1
