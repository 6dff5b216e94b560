WITH totals AS (
    SELECT ville, abbr, 'avg_' || pollutant AS figure, count(value) AS n,
           sum((value::DECIMAL(28, 6) * 1000000)::HUGEINT) AS millionths
    FROM facts UNPIVOT INCLUDE NULLS (value FOR pollutant IN (co, no, no2, o3, so2, pm2_5, pm10, nh3))
    GROUP BY ALL
)
SELECT *
FROM (SELECT ville, abbr, figure, sign(millionths) * ((abs(millionths) + 5000 * n) // (10000 * n)) / 100 AS mean FROM totals)
PIVOT (any_value(mean) FOR figure IN (avg_co, avg_no, avg_no2, avg_o3, avg_so2, avg_pm2_5, avg_pm10, avg_nh3))
