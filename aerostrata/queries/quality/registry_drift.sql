SELECT abbr,
       CASE WHEN other_name IS NULL THEN 'unregistered'
            WHEN row_count = 0 THEN 'no_data'
            WHEN greatest(other_name, other_country, other_place) > 0 THEN 'drifted'
            ELSE 'ok' END AS status,
       * EXCLUDE (abbr)
FROM (
    SELECT abbr, count(pos) AS row_count,
           if(nom IS NULL, NULL, count(pos) FILTER (ville IS DISTINCT FROM nom)) AS other_name,
           if(nom IS NULL, NULL, count(pos) FILTER (seen.pays IS DISTINCT FROM villes.pays)) AS other_country,
           if(nom IS NULL, NULL, count(pos) FILTER ((latitude = lat AND longitude = lon) IS NOT TRUE)) AS other_place
    FROM (SELECT DISTINCT * FROM archive WHERE abbr IS NOT NULL) AS seen FULL JOIN villes USING (abbr)
    GROUP BY abbr, nom
)
