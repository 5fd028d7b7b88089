-- Players holding each heroine at each current level.
SELECT heroine, final_level, count(*) AS users
FROM (
  SELECT user_id, heroine,
         first(final_level ORDER BY event_time DESC, event_id DESC, received_time DESC, event_name DESC,
                                    app_version DESC, parameters DESC) AS final_level
  FROM scoped WHERE event_name = 'heroine_upgrade' AND heroine IS NOT NULL AND final_level IS NOT NULL
  GROUP BY 1, 2
) GROUP BY 1, 2
