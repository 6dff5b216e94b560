WITH checks(check_no, cut) AS (
    VALUES (1, TIMESTAMP '2024-03-06 06:00:00'), (2, TIMESTAMP '2024-03-08 00:00:00'), (3, TIMESTAMP 'infinity')
),
present AS (
    SELECT check_no, landing_id FROM checks JOIN raw_documents ON make_timestamp(epoch_us(landed_at)) < cut
    QUALIFY row_number() OVER (PARTITION BY check_no, doc_path ORDER BY landed_at DESC, landing_id DESC) = 1
),
rebuilt AS (
    SELECT check_no, abbr, timestamp_utc, doc_path, struct_pack(
               ville := nullif(ville, ''), pays := nullif(pays, ''), latitude, longitude,
               aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3) AS content
    FROM present JOIN raw_readings USING (landing_id)
    WHERE run = 'log' AND abbr <> ''
    QUALIFY row_number() OVER (PARTITION BY check_no, abbr, timestamp_utc ORDER BY doc_path DESC, pos DESC) = 1
)
SELECT check_no, abbr, timestamp_utc,
       CASE WHEN earlier.doc_path IS NULL THEN 'inserted' WHEN later.doc_path IS NULL THEN 'deleted' ELSE 'updated' END
           AS change,
       coalesce(later.doc_path, earlier.doc_path) AS doc_path, unnest(coalesce(later.content, earlier.content))
FROM rebuilt later
FULL JOIN (SELECT * REPLACE (check_no + 1 AS check_no) FROM rebuilt WHERE check_no < 3) earlier
    USING (check_no, abbr, timestamp_utc)
WHERE later.content IS DISTINCT FROM earlier.content
