SELECT abbr, range_start, range_end, doc_path,
       if(landing_id IS NULL, status, 'skipped') AS status,
       if(landing_id IS NULL, attempts, 0) AS attempts,
       if(landing_id IS NULL, entries, NULL) AS entries
FROM requests LEFT JOIN stored_files USING (doc_path)
WHERE run = 'backfill'
