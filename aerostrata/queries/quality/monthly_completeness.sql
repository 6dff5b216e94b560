SELECT villes.abbr, range_start::DATE AS month_start, (date_diff('hour', range_start, range_end) + 1)::INT AS expected_hours,
       count(DISTINCT date_trunc('hour', timestamp_utc))::INT AS covered_hours, covered_hours / expected_hours AS share
FROM (FROM villes, months) AS villes
LEFT JOIN archive ON archive.abbr = villes.abbr AND timestamp_utc BETWEEN range_start AND range_end
GROUP BY villes.abbr, range_start, range_end
