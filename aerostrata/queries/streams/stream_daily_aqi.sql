SELECT abbr, timestamp_utc::DATE AS date_utc, count(*) AS row_count, avg(aqi) AS mean_aqi, max(aqi) AS max_aqi,
       sum(aqi) >= 3 * count(*) AS bad_day
FROM first_versions
WHERE aqi IS NOT NULL
GROUP BY ALL
