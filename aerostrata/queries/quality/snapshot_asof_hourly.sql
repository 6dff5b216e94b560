SELECT taken.abbr, taken.timestamp_utc, taken.aqi, taken.pm2_5,
       hourly.timestamp_utc AS hourly_at, hourly.aqi AS hourly_aqi, hourly.pm2_5 AS hourly_pm2_5
FROM (FROM clean WHERE doc_kind = 'snapshot') AS taken
LEFT JOIN (FROM clean WHERE doc_kind IN ('hourly', 'backfill')) AS hourly
    ON hourly.abbr = taken.abbr AND hourly.timestamp_utc BETWEEN taken.timestamp_utc - INTERVAL 3 HOUR AND taken.timestamp_utc
QUALIFY row_number() OVER (PARTITION BY taken.abbr, taken.timestamp_utc ORDER BY hourly.timestamp_utc DESC) = 1
