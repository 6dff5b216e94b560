WITH assessed AS (
    SELECT abbr, year(date_utc)::SMALLINT AS annee, date_utc, avg(pm2_5::DECIMAL(28, 6)) AS mean,
           sum(pm2_5::DECIMAL(28, 6)) > 25 * count(*) AS exceeds
    FROM hourly_facts
    WHERE pm2_5 >= 0
    GROUP BY abbr, date_utc
    HAVING count(*) >= 18
),
islands AS (
    SELECT *, date_utc - (row_number() OVER (PARTITION BY abbr, annee, exceeds ORDER BY date_utc))::INT AS island
    FROM assessed
)
SELECT abbr, annee, count(*)::INT AS assessed_days, (count(*) FILTER (exceeds))::INT AS exceeding_days,
       max(if(exceeds, streak, 0))::INT AS longest_streak, max(mean)::DOUBLE AS worst_mean
FROM (SELECT *, count(*) OVER (PARTITION BY abbr, annee, exceeds, island) AS streak FROM islands)
GROUP BY ALL
