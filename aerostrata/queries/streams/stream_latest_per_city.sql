SELECT abbr, ville, timestamp_utc, aqi, pm2_5, pm10, no2, o3
FROM clean
QUALIFY timestamp_utc = max(timestamp_utc) OVER (PARTITION BY abbr)
