SELECT doc_path,
       CASE WHEN NOT readable THEN 'unreadable'
            WHEN len(list) = 0 THEN 'no_entries'
            WHEN (doc ->> '$._meta.abbr') IS NULL THEN 'no_city'
            ELSE 'accepted' END AS verdict,
       CASE WHEN readable THEN len(list)::INT END AS entries,
       CASE WHEN readable THEN len([1 FOR entry IN list IF (entry ->> 'dt') IS NULL])::INT END AS undated
FROM parsed_files
WHERE run = 'stored'
