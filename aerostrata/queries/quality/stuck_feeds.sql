WITH compared AS (
    SELECT *, lag(pollutants) OVER in_time IS NOT DISTINCT FROM pollutants
              AND timestamp_utc <= lag(timestamp_utc) OVER in_time + INTERVAL 1 HOUR AS repeats
    FROM (SELECT *, [co, no, no2, o3, so2, pm2_5, pm10, nh3] AS pollutants FROM clean)
    WINDOW in_time AS (PARTITION BY abbr ORDER BY timestamp_utc)
)
SELECT abbr, min(timestamp_utc) AS first_at, max(timestamp_utc) AS last_at, count(*) AS row_count, pm2_5
FROM (SELECT *, count(*) FILTER (NOT repeats) OVER (PARTITION BY abbr ORDER BY timestamp_utc) AS spell FROM compared)
WHERE list_count(pollutants) > 0
GROUP BY abbr, spell, pm2_5
HAVING last_at >= first_at + INTERVAL 6 HOUR
