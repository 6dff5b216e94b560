SELECT nullif(ville, '') AS ville, abbr, nullif(pays, '') AS pays, latitude, longitude,
       timestamp_utc, date_utc, heure_utc, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3
FROM raw_clean
WHERE run = 'stored'
