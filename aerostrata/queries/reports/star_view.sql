SELECT fait_id, ville, abbr, pays, latitude, longitude, date_utc, jour, mois, trimestre, annee, nom_jour, nom_mois,
       heure_utc, heure, periode_journee, aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3
FROM facts
