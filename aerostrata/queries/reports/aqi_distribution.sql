SELECT ville, abbr, aqi, count(*) AS nb
FROM facts
GROUP BY ALL
