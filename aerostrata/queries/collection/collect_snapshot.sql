SELECT abbr, doc_path, status, attempts, entries,
       if(status = 'ok', nom, NULL) AS ville, if(status = 'ok', '20240308T000002Z', NULL) AS collecte_le
FROM requests
WHERE run = 'snapshot'
