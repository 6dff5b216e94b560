WITH cities AS (SELECT count(DISTINCT abbr) FROM facts)
SELECT * FROM (VALUES
    ('total_readings', 1),
    ('readings_per_city', (FROM cities)),
    ('date_coverage', 1),
    ('latest_per_city', (FROM cities)),
    ('pollutant_means', (FROM cities)),
    ('aqi_distribution', (SELECT count(DISTINCT (abbr, aqi)) FROM facts)),
    ('worst_days', (SELECT least(count(*), 10) FROM (SELECT 1 FROM facts GROUP BY ville, date_utc HAVING avg(aqi) >= 3))),
    ('aqi_by_day_part', (SELECT count(DISTINCT periode_journee) FROM facts)),
    ('pm_correlation', (SELECT count(DISTINCT ville) FROM facts WHERE pm2_5 IS NOT NULL AND pm10 IS NOT NULL))
) AS reports(report, row_count)
