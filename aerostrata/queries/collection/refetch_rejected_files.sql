WITH rejected AS (
    SELECT doc_path, split_part(doc_path, '/', 1) AS abbr,
           CASE WHEN NOT readable THEN 'unreadable' WHEN len(list) = 0 THEN 'no_entries' ELSE 'no_city' END AS verdict,
           replace(doc_path, abbr || '/' || abbr || '_', '') AS name
    FROM parsed_files
    WHERE run = 'stored' AND (NOT readable OR len(list) = 0 OR (doc ->> '$._meta.abbr') IS NULL)
),
ranges AS (
    SELECT doc_path, abbr, strptime(name[:11], '%Y%m%dT%H') AS range_start, range_start + INTERVAL 1 HOUR AS range_end
    FROM rejected WHERE regexp_full_match(name, '\d{8}T\d\d0000Z\.json')
    UNION ALL
    SELECT doc_path, abbr, strptime(name[9:16], '%Y%m%d'), strptime(name[18:25], '%Y%m%d') + INTERVAL 86399 SECOND
    FROM rejected WHERE regexp_full_match(name, 'history_\d{8}_\d{8}\.json')
),
repair_attempts AS (
    SELECT * FROM repair_calls
    WHERE endpoint = 'history'
    QUALIFY row_number() OVER (PARTITION BY lat, lon, range_start, range_end ORDER BY call_id) <= 3
),
replies AS (
    SELECT lat, lon, make_timestamp(epoch_us(range_start)) AS range_start, make_timestamp(epoch_us(range_end)) AS range_end,
           arg_min(CASE WHEN NOT readable THEN 'unreadable' WHEN len(list) = 0 THEN 'no_entries' ELSE 'accepted' END,
                   call_id) AS new_verdict
    FROM repair_attempts JOIN parsed_files ON run = 'repair' AND landing_id = call_id
    WHERE http_status < 400 AND json_type(doc) = 'OBJECT'
    GROUP BY ALL
),
repeated AS (
    SELECT doc_path, if(new_verdict IS NULL, 'failed', 'ok') AS status, new_verdict
    FROM ranges JOIN villes USING (abbr) LEFT JOIN replies USING (lat, lon, range_start, range_end)
)
SELECT doc_path, rejected.verdict AS old_verdict, coalesce(status, 'not_repeatable') AS status,
       coalesce(new_verdict, rejected.verdict) AS verdict
FROM rejected LEFT JOIN repeated USING (doc_path)
