WITH by_place AS (
    SELECT *, unnest(['all', 'country', 'city']) AS place_level, unnest(['all', pays, abbr]) AS place FROM facts
),
by_period AS (
    SELECT *, unnest(['all', 'year', 'quarter', 'month']) AS time_level,
           unnest(['all', strftime(date_utc, '%Y'), strftime(date_utc, '%Y-Q') || quarter(date_utc),
                   strftime(date_utc, '%Y-%m')]) AS period
    FROM by_place
)
SELECT place_level, place, time_level, period, count(*) AS facts, avg(aqi) AS mean_aqi, max(aqi) AS max_aqi,
       avg(pm2_5) FILTER (pm2_5 >= 0) AS mean_pm2_5
FROM by_period
GROUP BY ALL
