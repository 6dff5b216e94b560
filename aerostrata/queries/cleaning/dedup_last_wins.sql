SELECT abbr, timestamp_utc, doc_path, pos, versions, ville, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3
FROM clean
JOIN (SELECT abbr, timestamp_utc, count(DISTINCT (doc_path, pos)) AS versions FROM archive GROUP BY ALL)
    USING (abbr, timestamp_utc)
