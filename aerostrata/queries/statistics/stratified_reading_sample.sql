SELECT abbr, timestamp_utc, aqi, pm2_5, pm10, greatest(count(*) OVER (PARTITION BY abbr, aqi) / 20, 1) AS weight
FROM clean
WHERE aqi IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY abbr, aqi ORDER BY sha256(abbr || '|' || epoch(timestamp_utc)::BIGINT)) <= 20
