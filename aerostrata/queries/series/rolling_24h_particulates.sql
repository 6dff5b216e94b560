SELECT abbr, timestamp_utc, count(*) FILTER (pm2_5 >= 0) OVER one_day AS pm2_5_count,
       avg(pm2_5) FILTER (pm2_5 >= 0) OVER one_day AS pm2_5_mean, avg(pm10) FILTER (pm10 >= 0) OVER one_day AS pm10_mean
FROM clean
WINDOW one_day AS (PARTITION BY abbr ORDER BY timestamp_utc RANGE INTERVAL 86399 SECOND PRECEDING)
