SELECT ville, abbr, date_utc, heure_utc, aqi, pm2_5, pm10, no2, o3
FROM facts
QUALIFY date_id = max(date_id) OVER (PARTITION BY abbr) AND heure_id = max(heure_id) OVER (PARTITION BY abbr)
