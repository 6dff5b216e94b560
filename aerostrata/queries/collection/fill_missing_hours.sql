WITH present AS (
    SELECT abbr, timestamp_utc AS seen, lead(timestamp_utc) OVER (PARTITION BY abbr ORDER BY timestamp_utc) AS seen_next
    FROM clean
    WHERE timestamp_utc = date_trunc('hour', timestamp_utc)
),
holes AS (
    SELECT abbr, seen + INTERVAL 1 HOUR AS first_missing, seen_next - INTERVAL 1 HOUR AS last_missing,
           date_diff('hour', seen, seen_next) - 1 AS hours
    FROM present
    WHERE hours > 0
),
tries AS (
    SELECT *, row_number() OVER (PARTITION BY lat, lon, range_start, range_end ORDER BY call_id) AS attempt,
           http_status < 400 AND json_type(try_cast(body AS JSON)) = 'OBJECT' AS good
    FROM repair_calls
    WHERE endpoint = 'history'
    QUALIFY attempt <= 3
),
replies AS (
    SELECT lat, lon, make_timestamp(epoch_us(range_start)) AS first_missing,
           make_timestamp(epoch_us(range_end)) AS last_missing, min(attempt) AS attempt, min(call_id) AS landing_id
    FROM tries
    WHERE good
    GROUP BY ALL
),
fillings AS (
    SELECT landing_id, count(DISTINCT timestamp_utc) AS filled
    FROM replies JOIN raw_readings USING (landing_id)
    WHERE run = 'repair' AND timestamp_utc = date_trunc('hour', timestamp_utc)
      AND timestamp_utc BETWEEN first_missing AND last_missing
    GROUP BY ALL
)
SELECT abbr, first_missing, last_missing, hours,
       CASE WHEN nom IS NULL THEN 'unregistered' WHEN attempt IS NULL THEN 'failed' WHEN filled = hours THEN 'closed'
            WHEN filled IS NULL THEN 'open' ELSE 'partial' END AS status,
       if(nom IS NULL, 0, coalesce(attempt, 3))::INT AS attempts, coalesce(filled, 0) AS filled_hours,
       if(attempt IS NULL, NULL, abbr || '/' || abbr || strftime(first_missing, '_gap_%Y%m%dT%H%M%SZ')
                                 || strftime(last_missing, '_%Y%m%dT%H%M%SZ.json')) AS doc_path
FROM holes LEFT JOIN villes USING (abbr) LEFT JOIN replies USING (lat, lon, first_missing, last_missing)
LEFT JOIN fillings USING (landing_id)
