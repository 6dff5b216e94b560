WITH RECURSIVE chances(abbr, hours_ahead, start_aqi, aqi, chance) AS (
    SELECT abbr, 0, arg_max(aqi, instant), arg_max(aqi, instant), 1::DOUBLE
    FROM hourly_facts
    WHERE aqi BETWEEN 1 AND 5
    GROUP BY abbr
    UNION ALL
    SELECT chances.abbr, hours_ahead + 1, start_aqi, coalesce(to_aqi, aqi), sum(chance * coalesce(share, 1))
    FROM chances LEFT JOIN level_changes ON level_changes.abbr = chances.abbr AND from_aqi = aqi
    WHERE hours_ahead < 24
    GROUP BY ALL
)
SELECT abbr, hours_ahead, start_aqi, sum(aqi * chance) AS expected_aqi, sum(if(aqi >= 4, chance, 0)) AS chance_poor
FROM chances
WHERE hours_ahead > 0
GROUP BY ALL
