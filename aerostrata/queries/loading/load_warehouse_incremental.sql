WITH loaded AS (
    SELECT abbr, date_utc, heure_utc, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3, NULL::INT AS loaded_by FROM facts
    UNION ALL
    SELECT abbr, date_utc, heure_utc, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3, delivery
    FROM valid_rows ANTI JOIN facts USING (abbr, date_utc, heure_utc)
    QUALIFY row_number() OVER (PARTITION BY abbr, date_utc, heure_utc ORDER BY delivery, row_no) = 1
),
offered AS (SELECT abbr, first(ville ORDER BY delivery, row_no) AS ville FROM valid_rows GROUP BY abbr)
SELECT loaded.* EXCLUDE (loaded_by), coalesce(dim_ville.ville, offered.ville) AS ville, loaded_by
FROM loaded LEFT JOIN dim_ville USING (abbr) LEFT JOIN offered USING (abbr)
