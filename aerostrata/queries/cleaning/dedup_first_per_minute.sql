SELECT abbr, date_utc, heure_utc, timestamp_utc, collapsed, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3
FROM rebuilt_facts
