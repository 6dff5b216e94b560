SELECT date_id, date_utc, jour, mois, trimestre, annee, jour_semaine, nom_jour, nom_mois, false AS is_new FROM dim_date
UNION ALL
SELECT (SELECT coalesce(max(date_id), 0) FROM dim_date) + row_number() OVER (ORDER BY d), d,
       day(d)::SMALLINT, month(d)::SMALLINT, quarter(d)::SMALLINT, year(d)::SMALLINT, dayofweek(d)::SMALLINT,
       ['dimanche', 'lundi', 'mardi', 'mercredi', 'jeudi', 'vendredi', 'samedi'][dayofweek(d) + 1],
       ['janvier', 'fevrier', 'mars', 'avril', 'mai', 'juin',
        'juillet', 'aout', 'septembre', 'octobre', 'novembre', 'decembre'][month(d)],
       true
FROM (SELECT timestamp_utc::DATE AS d FROM archive EXCEPT SELECT date_utc FROM dim_date)
