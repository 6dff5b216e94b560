SELECT ville, abbr, date_utc, heure_utc, aqi, pm2_5, pm10, no2, o3
FROM facts
QUALIFY instant = max(instant) OVER (PARTITION BY abbr)
