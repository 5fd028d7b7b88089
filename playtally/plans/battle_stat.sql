-- Finished battles by player battle number, result and abandonment, per segment.
SELECT utm_campaign, platform, country, app_version, battle_number, result, leaved, count(*) AS battles
FROM ({numbered_battles})
GROUP BY 1, 2, 3, 4, 5, 6, 7
