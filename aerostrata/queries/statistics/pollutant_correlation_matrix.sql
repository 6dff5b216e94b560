WITH sides AS (
    SELECT abbr, fait_id, unnest(['co', 'no', 'no2', 'o3', 'so2', 'pm2_5', 'pm10', 'nh3']) AS pollutant,
           unnest([co, no, no2, o3, so2, pm2_5, pm10, nh3]) AS value, unnest(range(8)) AS place
    FROM facts
),
paired AS (
    SELECT a.abbr, a.pollutant AS pollutant_a, b.pollutant AS pollutant_b,
           if(a.value >= 0 AND b.value >= 0, a.value, NULL) AS x, if(x IS NULL, NULL, b.value) AS y
    FROM sides a JOIN sides b ON a.fait_id = b.fait_id AND a.place < b.place
)
SELECT abbr, pollutant_a, pollutant_b, count(x) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM paired
GROUP BY ALL
