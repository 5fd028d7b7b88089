-- Appearances, wins and win rate per heroine over paired battles.
SELECT heroine, count(*) AS battles, count(*) FILTER (WHERE won) AS wins,
       count(*) FILTER (WHERE won) / count(*) AS win_rate
FROM (SELECT unnest(lineup) AS heroine, won FROM ({paired_battles}))
GROUP BY 1
