SELECT abbr, date_utc, heure_utc, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3, false AS is_new FROM facts
UNION ALL
SELECT abbr, date_utc, heure_utc, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3, true
FROM raw_facts ANTI JOIN facts USING (abbr, date_utc, heure_utc)
WHERE run = 'hourly'
