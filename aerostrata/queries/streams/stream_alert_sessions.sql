WITH alerts AS (
    SELECT abbr, timestamp_utc, max(aqi) AS peak,
           timestamp_utc > lag(timestamp_utc) OVER (PARTITION BY abbr ORDER BY timestamp_utc) + INTERVAL 90 MINUTE AS starts
    FROM archive
    WHERE abbr IS NOT NULL AND aqi >= 4
    GROUP BY abbr, timestamp_utc
)
SELECT abbr, min(timestamp_utc) AS first_at, max(timestamp_utc) AS last_at, count(*) AS alert_times, max(peak) AS peak_aqi
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY abbr ORDER BY timestamp_utc) AS spell FROM alerts)
GROUP BY abbr, spell
