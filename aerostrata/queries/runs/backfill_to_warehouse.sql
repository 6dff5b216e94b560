SELECT abbr, date_trunc('month', date_utc)::DATE AS month_start, count(*) AS facts,
       count(DISTINCT date_utc)::INT AS days, avg(aqi) AS mean_aqi
FROM raw_facts
WHERE run = 'backfill'
GROUP BY ALL
