WITH winners AS (
    FROM raw_readings WHERE run = 'log'
    QUALIFY row_number() OVER (PARTITION BY landing_id, timestamp_utc ORDER BY pos DESC) = 1
)
SELECT abbr, date_utc, heure_utc, landing_id, aqi::SMALLINT AS aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3
FROM winners
WHERE is_loadable
QUALIFY row_number() OVER (PARTITION BY abbr, date_utc, heure_utc ORDER BY landed_at, landing_id, timestamp_utc) = 1
