SELECT abbr, date_utc, heure_utc, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3,
       CASE WHEN fait_id IS NULL THEN 'inserted'
            WHEN [aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3] IS DISTINCT FROM measures THEN 'updated'
            ELSE 'unchanged' END AS change,
       fait_id AS stored_fait_id
FROM rebuilt_facts
LEFT JOIN (SELECT abbr, date_utc, heure_utc, fait_id, [aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3] AS measures FROM facts)
    USING (abbr, date_utc, heure_utc)
UNION ALL
SELECT abbr, date_utc, heure_utc, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3, 'unchanged', fait_id
FROM facts ANTI JOIN rebuilt_facts USING (abbr, date_utc, heure_utc)
