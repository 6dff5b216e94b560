SELECT periode_journee, count(*) AS nb,
       sign(sum(aqi)) * ((200 * abs(sum(aqi)) + count(*)) // (2 * count(*))) / 100 AS aqi_moy
FROM facts
GROUP BY periode_journee
