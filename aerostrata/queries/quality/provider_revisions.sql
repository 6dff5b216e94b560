WITH versions AS (
    SELECT *, (row_number() OVER by_arrival)::INT AS version_no, lag(measures) OVER by_arrival AS previous
    FROM (SELECT DISTINCT *, [aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3] AS measures FROM archive WHERE abbr IS NOT NULL)
    WINDOW by_arrival AS (PARTITION BY abbr, timestamp_utc ORDER BY landed_at, doc_path, pos)
)
FROM (
    SELECT abbr, timestamp_utc, version_no,
           unnest(['aqi', 'co', 'no', 'no2', 'o3', 'so2', 'pm2_5', 'pm10', 'nh3']) AS measure,
           unnest(previous) AS old_value, unnest(measures) AS new_value, doc_path, landed_at
    FROM versions
)
WHERE version_no > 1 AND old_value IS DISTINCT FROM new_value
