WITH means AS (
    SELECT abbr, instant + to_hours(ahead) AS last_hour, avg(o3) AS mean
    FROM hourly_facts, range(8) AS offsets(ahead)
    WHERE o3 >= 0
    GROUP BY ALL
    HAVING count(*) >= 6
)
SELECT abbr, last_hour::DATE AS date_utc, count(*)::INT AS windows, max(mean) AS max_8h_o3
FROM means
GROUP BY ALL
