SELECT ville, date_utc, ((20 * sum(aqi) + count(*)) // (2 * count(*))) / 10 AS aqi_moyen
FROM facts
GROUP BY ville, date_utc
HAVING sum(aqi) >= 3 * count(*)
ORDER BY aqi_moyen DESC, ville, date_utc
LIMIT 10
