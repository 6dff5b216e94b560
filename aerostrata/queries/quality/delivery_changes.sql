WITH offered AS (
    SELECT delivery, abbr, date_utc, heure_utc, [aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3] AS measures
    FROM valid_rows
    QUALIFY row_number() OVER (PARTITION BY delivery, abbr, date_utc, heure_utc ORDER BY row_no) = 1
)
SELECT delivery, abbr, count(*) FILTER (earlier IS NULL) AS added,
       count(earlier) FILTER (earlier IS DISTINCT FROM measures) AS revised,
       count(earlier) FILTER (earlier IS NOT DISTINCT FROM measures) AS unchanged
FROM (SELECT *, lag(measures) OVER (PARTITION BY abbr, date_utc, heure_utc ORDER BY delivery) AS earlier FROM offered)
GROUP BY delivery, abbr
