WITH mended AS (
    SELECT *, dayofweek(date_utc)::SMALLINT AS number,
           ['dimanche', 'lundi', 'mardi', 'mercredi', 'jeudi', 'vendredi', 'samedi'][number + 1] AS name
    FROM dim_date
)
SELECT date_id, date_utc, number AS jour_semaine, name AS nom_jour, mended.nom_jour AS old_nom_jour,
       number <> mended.jour_semaine OR name <> mended.nom_jour AS changed,
       (SELECT count(*) FROM fait_qualite_air AS fact WHERE fact.date_id = mended.date_id) AS facts
FROM mended
