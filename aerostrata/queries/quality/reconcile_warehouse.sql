SELECT abbr, date_utc, count(*) FILTER (held IS NOT DISTINCT FROM rebuilt) AS same,
       count(*) FILTER (held IS NOT NULL AND rebuilt IS NOT NULL AND held IS DISTINCT FROM rebuilt) AS revised,
       count(*) FILTER (rebuilt IS NULL) AS only_stored, count(*) FILTER (held IS NULL) AS only_rebuilt
FROM (SELECT abbr, date_utc, heure_utc, [aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3] AS held FROM facts)
FULL JOIN (SELECT abbr, date_utc, heure_utc, [aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3] AS rebuilt FROM rebuilt_facts)
    USING (abbr, date_utc, heure_utc)
GROUP BY ALL
