WITH feeds AS (
    FROM archive
    QUALIFY row_number() OVER (PARTITION BY abbr, timestamp_utc, doc_kind ORDER BY landed_at, doc_path, pos) = 1
)
SELECT taken.abbr, taken.timestamp_utc AS snapshot_at, hourly.timestamp_utc AS hourly_at,
       taken.aqi AS snapshot_aqi, hourly.aqi AS hourly_aqi, taken.aqi = hourly.aqi AS agree
FROM feeds AS taken
JOIN feeds AS hourly ON hourly.abbr = taken.abbr AND abs(date_diff('second', hourly.timestamp_utc, taken.timestamp_utc)) <= 1800
WHERE taken.doc_kind = 'snapshot' AND hourly.doc_kind = 'hourly'
