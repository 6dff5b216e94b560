SELECT abbr, min(instant) AS first_hour, max(instant) AS last_hour, count(*) AS hours, max(aqi) AS peak_aqi,
       first(instant ORDER BY aqi DESC, instant) AS peak_at, avg(pm2_5) FILTER (pm2_5 >= 0) AS mean_pm2_5
FROM (
    SELECT *, instant - to_hours(row_number() OVER (PARTITION BY abbr ORDER BY instant)) AS island
    FROM hourly_facts
    WHERE aqi >= 3
)
GROUP BY abbr, island
