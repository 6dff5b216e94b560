WITH newest AS (FROM valid_rows WHERE delivery = (SELECT max(delivery) FROM clean_rows))
SELECT dense_rank() OVER (ORDER BY abbr) AS ville_id, dense_rank() OVER (ORDER BY date_utc) AS date_id,
       dense_rank() OVER (ORDER BY heure_utc) AS heure_id, first(ville) OVER (PARTITION BY abbr ORDER BY row_no) AS ville,
       abbr, date_utc, heure_utc, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3
FROM newest
QUALIFY row_number() OVER (PARTITION BY abbr, date_utc, heure_utc ORDER BY row_no) = 1
UNION ALL
SELECT ville_id, date_id, heure_id, ville, abbr, date_utc, heure_utc, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3
FROM facts
WHERE NOT EXISTS (FROM newest)
