WITH daily AS (SELECT abbr, date_utc, avg(pm2_5) AS mean FROM facts WHERE pm2_5 >= 0 GROUP BY ALL)
SELECT a.abbr, (count(DISTINCT a.date_utc) + 1)::INT AS days, min(a.date_utc) AS first_date, max(b.date_utc) AS last_date,
       median((b.mean - a.mean) / (b.date_utc - a.date_utc)) AS slope_per_day
FROM daily a JOIN daily b ON a.abbr = b.abbr AND a.date_utc < b.date_utc
GROUP BY a.abbr
