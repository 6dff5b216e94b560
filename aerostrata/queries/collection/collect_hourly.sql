SELECT abbr, doc_path, status, attempts, entries,
       if(status = 'ok', '2024-03-07T23:00:00+00:00', NULL) AS heure_debut,
       if(status = 'ok', '2024-03-08T00:00:00+00:00', NULL) AS heure_fin
FROM requests
WHERE run = 'hourly'
