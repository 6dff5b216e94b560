WITH RECURSIVE bad AS (SELECT abbr, date_utc FROM facts GROUP BY ALL HAVING sum(aqi) >= 3 * count(*)),
steps AS (
    SELECT abbr, other, 0 AS days FROM distances WHERE origin = 'warehouse' AND km <= 50
    UNION ALL
    SELECT abbr, abbr, unnest([-1, 1]) FROM dim_ville
),
reach(abbr, date_utc, to_abbr, to_date) AS (
    SELECT abbr, date_utc, abbr, date_utc FROM bad
    UNION
    SELECT reach.abbr, reach.date_utc, bad.abbr, bad.date_utc
    FROM reach JOIN steps ON steps.abbr = to_abbr JOIN bad ON bad.abbr = other AND bad.date_utc = to_date + days
)
SELECT abbr, date_utc, min(to_date) AS episode_date, first(to_abbr ORDER BY to_date, to_abbr) AS episode_abbr,
       count(*) AS city_days, count(DISTINCT to_abbr) AS cities
FROM reach
GROUP BY ALL
