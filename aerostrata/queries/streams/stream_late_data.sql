WITH firsts AS (
    SELECT abbr, timestamp_utc, aqi AS first_aqi, landed_at AS first_landed_at,
           [aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3] AS first_measures
    FROM first_versions
)
SELECT abbr, timestamp_utc, doc_path, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3, first_aqi, first_landed_at,
       [aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3] IS DISTINCT FROM first_measures AS revised
FROM clean JOIN firsts USING (abbr, timestamp_utc)
