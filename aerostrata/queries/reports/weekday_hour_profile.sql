SELECT abbr, dayofweek(date_utc)::SMALLINT AS jour_semaine, heure, count(*) AS facts, avg(aqi) AS mean_aqi,
       avg(no2) FILTER (no2 >= 0) AS mean_no2, avg(o3) FILTER (o3 >= 0) AS mean_o3
FROM facts
GROUP BY ALL
