-- Appearances, wins and win rate per unordered heroine pair over paired battles.
, pb AS (SELECT row_number() OVER () AS bid, lineup, won FROM ({paired_battles})),
ex AS (SELECT bid, unnest(lineup) AS h, won FROM pb)
SELECT a.h AS heroine_a, b.h AS heroine_b, count(*) AS battles, count(*) FILTER (WHERE a.won) AS wins,
       count(*) FILTER (WHERE a.won) / count(*) AS win_rate
FROM ex a JOIN ex b ON a.bid = b.bid AND a.h < b.h
GROUP BY 1, 2
