SELECT doc_path, landing_id, make_timestamp(epoch_us(landed_at)) AS landed_at, landings, versions,
       strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM stored_files
JOIN (SELECT doc_path, count(*) AS landings, count(DISTINCT body) AS versions FROM raw_documents GROUP BY ALL)
    USING (doc_path)
