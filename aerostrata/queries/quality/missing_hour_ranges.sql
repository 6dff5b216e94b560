WITH present AS (
    SELECT abbr, timestamp_utc AS seen, lead(timestamp_utc) OVER (PARTITION BY abbr ORDER BY timestamp_utc) AS seen_next
    FROM clean
    WHERE timestamp_utc = date_trunc('hour', timestamp_utc)
)
SELECT abbr, seen + INTERVAL 1 HOUR AS first_missing, seen_next - INTERVAL 1 HOUR AS last_missing,
       date_diff('hour', seen, seen_next) - 1 AS hours
FROM present
WHERE hours > 0
