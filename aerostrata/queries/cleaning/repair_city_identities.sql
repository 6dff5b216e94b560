WITH letters AS (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals),
registered AS (
    SELECT villes.*, translate(abbr, capitals, lower(capitals)) AS folded, count(*) OVER (PARTITION BY folded) AS alike
    FROM villes, letters
),
coded AS (
    SELECT archive.*, coalesce(nullif(abbr, ''), split_part(doc_path, '/', 1)) AS code,
           translate(code, capitals, lower(capitals)) AS folded
    FROM archive, letters
)
SELECT nom AS ville, city.abbr, city.pays, lat AS latitude, lon AS longitude, timestamp_utc, doc_path,
       aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3,
       CASE WHEN coalesce(coded.abbr, '') = '' THEN 'restored'
            WHEN coded.abbr <> city.abbr THEN 'recoded'
            WHEN (coded.ville, coded.pays, coded.latitude, coded.longitude) IS DISTINCT FROM (nom, city.pays, lat, lon)
                THEN 'relabelled'
            ELSE 'none' END AS repair
FROM coded JOIN registered city USING (folded)
WHERE code = city.abbr OR alike = 1
QUALIFY row_number() OVER (PARTITION BY city.abbr, timestamp_utc ORDER BY doc_path DESC, pos DESC) = 1
