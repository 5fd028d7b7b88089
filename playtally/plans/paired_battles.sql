-- Battle starts directly followed by a finish, with the start's distinct line-up and the outcome.
SELECT user_id, list_distinct(coalesce(prev_heroines, []::VARCHAR[])) AS lineup, result = 'win' AS won
FROM (
  SELECT user_id, event_name, result,
         lag(event_name) OVER (PARTITION BY user_id ORDER BY {row_order}) AS prev_name,
         lag(heroines) OVER (PARTITION BY user_id ORDER BY {row_order}) AS prev_heroines
  FROM scoped WHERE event_name IN ('battle_start', 'battle_finish')
) WHERE event_name = 'battle_finish' AND prev_name = 'battle_start'
