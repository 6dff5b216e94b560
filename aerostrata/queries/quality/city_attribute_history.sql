WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY abbr ORDER BY timestamp_utc)
              - row_number() OVER (PARTITION BY abbr, ville, pays, latitude, longitude ORDER BY timestamp_utc) AS island
    FROM clean
)
SELECT abbr, (row_number() OVER in_time)::INT AS version_no, ville, pays, latitude, longitude,
       min(timestamp_utc) AS valid_from, lead(min(timestamp_utc)) OVER in_time AS valid_to, count(*) AS row_count
FROM placed
GROUP BY abbr, ville, pays, latitude, longitude, island
WINDOW in_time AS (PARTITION BY abbr ORDER BY min(timestamp_utc))
