SELECT abbr, timestamp_utc::DATE AS date_utc, count(*) AS row_count, avg(aqi) AS mean_aqi, max(aqi) AS max_aqi,
       avg(pm2_5) FILTER (pm2_5 >= 0) AS mean_pm2_5, avg(pm10) FILTER (pm10 >= 0) AS mean_pm10,
       avg(no2) FILTER (no2 >= 0) AS mean_no2, max(last_landing) >= '2024-03-04' AS refreshed
FROM clean
JOIN (SELECT abbr, timestamp_utc, max(landed_at) AS last_landing FROM archive GROUP BY ALL) USING (abbr, timestamp_utc)
GROUP BY ALL
