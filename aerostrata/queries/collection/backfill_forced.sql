SELECT abbr, doc_path,
       CASE WHEN status = 'ok' AND stored.landing_id IS NOT NULL THEN 'replaced'
            WHEN status = 'ok' THEN 'added'
            WHEN stored.landing_id IS NOT NULL THEN 'kept'
            ELSE 'missing' END AS outcome,
       CASE WHEN readable THEN len(list)::INT END AS entries
FROM requests
LEFT JOIN stored_files AS stored USING (doc_path)
LEFT JOIN (FROM parsed_files WHERE run = 'forced') USING (doc_path)
WHERE requests.run = 'backfill' AND range_start >= '2023-10-01'
