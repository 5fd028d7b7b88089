-- Row counts of the fifteen tables the refresh writes.
SELECT 'user_data' AS table_name, count(*) AS "rows" FROM ({user_data})
UNION ALL
SELECT 'dau_dashboard' AS table_name, count(*) AS "rows" FROM ({dau_dashboard})
UNION ALL
SELECT 'mau_dashboard' AS table_name, count(*) AS "rows" FROM ({mau_dashboard})
UNION ALL
SELECT 'wau_dashboard' AS table_name, count(*) AS "rows" FROM ({wau_dashboard})
UNION ALL
SELECT 'sticky_factor_dashboard' AS table_name, count(*) AS "rows" FROM ({sticky_factor_dashboard})
UNION ALL
SELECT 'retention_dashboard' AS table_name, count(*) AS "rows" FROM ({retention_dashboard})
UNION ALL
SELECT 'hourly_tech_monitor' AS table_name, count(*) AS "rows" FROM ({hourly_tech_monitor})
UNION ALL
SELECT 'session_duration' AS table_name, count(*) AS "rows" FROM ({session_duration})
UNION ALL
SELECT 'tutorial' AS table_name, count(*) AS "rows" FROM ({tutorial})
UNION ALL
SELECT 'scene_progression' AS table_name, count(*) AS "rows" FROM ({scene_progression})
UNION ALL
SELECT 'photo_progression' AS table_name, count(*) AS "rows" FROM ({photo_progression})
UNION ALL
SELECT 'battles_progression' AS table_name, count(*) AS "rows" FROM ({battles_progression})
UNION ALL
SELECT 'heroines_by_battle' AS table_name, count(*) AS "rows" FROM ({heroines_by_battle})
UNION ALL
SELECT 'heroines_upgrades' AS table_name, count(*) AS "rows" FROM ({heroines_upgrades})
UNION ALL
SELECT 'battle_stat' AS table_name, count(*) AS "rows" FROM ({battle_stat})
