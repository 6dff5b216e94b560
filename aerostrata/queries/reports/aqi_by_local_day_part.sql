SELECT pays,
       ['nuit', 'matin', 'apres-midi', 'soiree'][1 + hour(instant + to_hours(floor(longitude / 15 + 0.5)::INT)) // 6]
           AS periode_journee,
       count(*) AS facts, avg(aqi) AS mean_aqi,
       avg(no2) FILTER (no2 >= 0) AS mean_no2, avg(o3) FILTER (o3 >= 0) AS mean_o3
FROM facts
GROUP BY 1, 2
