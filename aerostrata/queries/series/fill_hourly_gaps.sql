WITH observed AS (
    SELECT abbr, instant, pm2_5, lead(pm2_5) OVER in_time AS next_value,
           date_diff('hour', instant, lead(instant) OVER in_time) AS distance
    FROM hourly_facts
    WHERE pm2_5 >= 0
    WINDOW in_time AS (PARTITION BY abbr ORDER BY instant)
)
SELECT abbr, instant AS hour_utc, pm2_5, false AS filled FROM observed
UNION ALL
SELECT abbr, instant + to_hours(step), (pm2_5 * (distance - step) + next_value * step) / distance, true
FROM observed JOIN generate_series(1, 6) AS steps(step) ON step < distance
WHERE distance <= 7
