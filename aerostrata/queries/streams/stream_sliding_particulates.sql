SELECT abbr, time_bucket(INTERVAL 6 HOUR, timestamp_utc) - to_hours(back) AS window_start,
       count(*) AS row_count, avg(pm2_5) AS mean_pm2_5, max(pm2_5) AS max_pm2_5
FROM first_versions, unnest([0, 6, 12, 18]) AS offsets(back)
WHERE pm2_5 >= 0
GROUP BY ALL
