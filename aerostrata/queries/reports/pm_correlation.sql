SELECT ville, CASE WHEN min(pm2_5) < max(pm2_5) AND min(pm10) < max(pm10) THEN round(corr(pm2_5, pm10), 3) END AS corr_pm
FROM facts
WHERE pm2_5 + pm10 IS NOT NULL
GROUP BY ville
