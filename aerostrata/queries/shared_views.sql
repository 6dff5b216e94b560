-- Views that the statements beside the queries have in common. Times are plain UTC timestamps.
WITH
archive AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(timestamp_utc)) AS timestamp_utc, make_timestamp(epoch_us(landed_at)) AS landed_at)
    FROM readings
),
clean AS (
    SELECT * FROM archive WHERE abbr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY abbr, timestamp_utc ORDER BY doc_path DESC, pos DESC) = 1
),
clean_values AS (
    SELECT abbr, timestamp_utc, pollutant, value
    FROM clean UNPIVOT (value FOR pollutant IN (co, no, no2, o3, so2, pm2_5, pm10, nh3))
),
first_versions AS (
    SELECT * FROM archive WHERE abbr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY abbr, timestamp_utc ORDER BY landed_at, doc_path, pos) = 1
),
loadable AS (
    SELECT *, timestamp_utc::DATE AS date_utc, strftime(timestamp_utc, '%H:%M') AS heure_utc
    FROM clean
    WHERE length(ville) BETWEEN 1 AND 100 AND length(abbr) BETWEEN 1 AND 5 AND length(pays) BETWEEN 1 AND 5
      AND latitude IS NOT NULL AND longitude IS NOT NULL AND aqi IS NOT NULL
),
rebuilt_facts AS (
    SELECT *, count(*) OVER (PARTITION BY abbr, date_utc, heure_utc) AS collapsed
    FROM loadable
    QUALIFY row_number() OVER (PARTITION BY abbr, date_utc, heure_utc ORDER BY timestamp_utc) = 1
),

-- The stored warehouse.
facts AS (
    SELECT *, date_utc + to_hours(heure) + to_minutes(minute) AS instant
    FROM fait_qualite_air JOIN dim_ville USING (ville_id) JOIN dim_date USING (date_id) JOIN dim_heure USING (heure_id)
),
hourly_facts AS (SELECT * FROM facts WHERE minute = 0),
level_changes AS (
    SELECT a.abbr, a.aqi AS from_aqi, b.aqi AS to_aqi, count(*) AS transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY a.abbr, a.aqi) AS share
    FROM hourly_facts a JOIN hourly_facts b ON a.abbr = b.abbr AND b.instant = a.instant + INTERVAL 1 HOUR
    WHERE a.aqi BETWEEN 1 AND 5 AND b.aqi BETWEEN 1 AND 5
    GROUP BY a.abbr, a.aqi, b.aqi
),

-- Haversine distances between the cities of the registry, and between those of the warehouse.
places AS (
    SELECT 'registry' AS origin, abbr, radians(lat) AS lat, radians(lon) AS lon FROM villes
    UNION ALL
    SELECT 'warehouse', abbr, radians(latitude), radians(longitude) FROM dim_ville
),
distances AS (
    SELECT a.origin, a.abbr, b.abbr AS other, 2 * 6371 * asin(least(1, sqrt(
               sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2))) AS km
    FROM places a JOIN places b ON a.origin = b.origin AND a.abbr <> b.abbr
),

-- The deliveries of the clean CSV, typed.
csv_numbers AS (
    SELECT *, [co, no, no2, o3, so2, pm2_5, pm10, nh3] AS texts,
           [CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(x AS DOUBLE)) THEN try_cast(x AS DOUBLE) END
            FOR x IN [co, no, no2, o3, so2, pm2_5, pm10, nh3, latitude, longitude]] AS numbers
    FROM clean_rows
),
csv_values AS (
    SELECT row_no, delivery,
           CASE WHEN length(ville) BETWEEN 1 AND 100 THEN ville END AS ville,
           CASE WHEN length(abbr) BETWEEN 1 AND 5 THEN abbr END AS abbr,
           CASE WHEN length(pays) BETWEEN 1 AND 5 THEN pays END AS pays,
           numbers[9] AS latitude, numbers[10] AS longitude,
           CASE WHEN regexp_full_match(date_utc, '\d{4}-\d\d-\d\d') AND date_utc >= '0001'
                THEN try_cast(date_utc AS DATE) END AS date_utc,
           CASE WHEN regexp_full_match(heure_utc, '\d\d:[0-5]\d') AND heure_utc < '24' THEN heure_utc END AS heure_utc,
           CASE WHEN regexp_full_match(aqi, ' *[+-]?\d+ *') THEN try_cast(aqi AS SMALLINT) END AS aqi,
           numbers[1] AS co, numbers[2] AS no, numbers[3] AS no2, numbers[4] AS o3,
           numbers[5] AS so2, numbers[6] AS pm2_5, numbers[7] AS pm10, numbers[8] AS nh3,
           [name FOR name, n IN ['co', 'no', 'no2', 'o3', 'so2', 'pm2_5', 'pm10', 'nh3']
            IF texts[n] <> '' AND numbers[n] IS NULL] AS faulty_pollutants
    FROM csv_numbers
),
typed_rows AS (
    SELECT * EXCLUDE (faulty_pollutants), concat_ws(',',
               if(ville IS NULL, 'ville', NULL), if(abbr IS NULL, 'abbr', NULL), if(pays IS NULL, 'pays', NULL),
               if(latitude IS NULL, 'latitude', NULL), if(longitude IS NULL, 'longitude', NULL),
               if(date_utc IS NULL, 'date_utc', NULL), if(heure_utc IS NULL, 'heure_utc', NULL),
               if(aqi IS NULL, 'aqi', NULL), nullif(array_to_string(faulty_pollutants, ','), '')) AS faults
    FROM csv_values
),
valid_rows AS (SELECT * FROM typed_rows WHERE faults = ''),

-- The recorded calls, and the requests of each kind of collection run.
attempts AS (
    SELECT *, row_number() OVER (PARTITION BY endpoint, lat, lon, range_start, range_end ORDER BY call_id) AS attempt,
           http_status < 400 AND json_type(try_cast(body AS JSON)) = 'OBJECT' AS good
    FROM api_calls
    QUALIFY attempt <= 3
),
answers AS (
    SELECT endpoint, lat, lon,
           make_timestamp(epoch_us(range_start)) AS range_start, make_timestamp(epoch_us(range_end)) AS range_end,
           min(attempt) FILTER (good) AS attempt, arg_min(body, attempt) FILTER (good) AS answer
    FROM attempts
    GROUP BY ALL
),
months AS (
    SELECT start AS range_start, least(start + INTERVAL 1 MONTH, '2024-03-08') - INTERVAL 1 SECOND AS range_end
    FROM generate_series(TIMESTAMP '2023-04-01', TIMESTAMP '2024-03-01', INTERVAL 1 MONTH) AS calendar(start)
),
periods(run, endpoint, range_start, range_end, stem) AS (
    VALUES ('snapshot', 'current', TIMESTAMP '2024-03-08 00:00:02', TIMESTAMP '2024-03-08 00:00:02', '20240308T000002Z'),
           ('hourly', 'history', TIMESTAMP '2024-03-07 23:00:00', TIMESTAMP '2024-03-08 00:00:00', '20240307T230000Z')
    UNION ALL
    SELECT 'backfill', 'history', *, strftime(range_start, 'history_%Y%m%d_') || strftime(range_end, '%Y%m%d') FROM months
),
requests AS (
    SELECT run, abbr, nom, range_start, range_end, abbr || '/' || abbr || '_' || stem || '.json' AS doc_path,
           if(answer IS NULL, 'failed', 'ok') AS status, coalesce(attempt, 3)::INT AS attempts,
           if(answer IS NULL, NULL, coalesce(json_array_length(answer, '$.list'), 0))::INT AS entries,
           if(answer IS NULL, NULL, json_merge_patch(answer, json_object('_meta',
               json_object('ville', nom, 'abbr', abbr, 'pays', pays, 'lat', lat, 'lon', lon))))::VARCHAR AS body
    FROM (FROM villes, periods) LEFT JOIN answers USING (endpoint, lat, lon, range_start, range_end)
),

-- The raw folder as stored, as each run leaves it, and as the log of all landings; then the replies to repairs.
stored_files AS (
    SELECT * FROM raw_documents
    QUALIFY row_number() OVER (PARTITION BY doc_path ORDER BY landed_at DESC, landing_id DESC) = 1
),
new_files AS (
    SELECT run, doc_path, body FROM requests
    WHERE status = 'ok' AND NOT (run = 'backfill' AND doc_path IN (SELECT doc_path FROM raw_documents))
    UNION ALL
    SELECT 'forced', doc_path, body FROM requests WHERE status = 'ok' AND run = 'backfill'
),
raw_files AS (
    SELECT * FROM (FROM stored_files, unnest(['stored', 'snapshot', 'hourly', 'backfill', 'forced']) AS runs(run))
    ANTI JOIN new_files USING (run, doc_path)
    UNION ALL BY NAME
    SELECT * FROM new_files
    UNION ALL BY NAME
    SELECT *, 'log' AS run FROM raw_documents
    UNION ALL BY NAME
    SELECT call_id AS landing_id, body, 'repair' AS run FROM repair_calls
),
parsed_files AS (
    SELECT *, try_cast(body AS JSON) AS doc, json_extract(doc, '$.list[*]') AS list,
           ['NULL', 'BIGINT', 'UBIGINT'] AS whole, coalesce(
               json_type(doc) = 'OBJECT'
               AND json_type(doc, ['$.list']) <@ ['NULL', 'ARRAY']
               AND flatten([json_type(doc, ['$.coord', '$._meta']), json_type(doc, '$.list[*]'),
                            json_type(doc, '$.list[*].main'), json_type(doc, '$.list[*].components')])
                   <@ ['NULL', 'OBJECT']
               AND json_type(doc, ['$._meta.ville', '$._meta.abbr', '$._meta.pays', '$._meta.type',
                                   '$._meta.collecte_le', '$._meta.heure_debut', '$._meta.heure_fin',
                                   '$._meta.plage_debut', '$._meta.plage_fin']) <@ ['NULL', 'VARCHAR']
               AND json_type(doc, ['$.coord.lat', '$.coord.lon', '$._meta.lat', '$._meta.lon']) <@ (whole || ['DOUBLE'])
               AND flatten([json_type(parts, ['co', 'no', 'no2', 'o3', 'so2', 'pm2_5', 'pm10', 'nh3'])
                            FOR parts IN json_extract(doc, '$.list[*].components')]) <@ (whole || ['DOUBLE'])
               AND (json_type(doc, '$.list[*].dt') || json_type(doc, '$.list[*].main.aqi')) <@ whole,
               false) AS readable
    FROM raw_files
),
raw_entries AS (
    SELECT run, landing_id, landed_at, doc_path, doc -> '_meta' AS meta,
           (generate_subscripts(list, 1) - 1)::INT AS pos, unnest(list) AS entry
    FROM parsed_files
    WHERE readable
),
raw_readings AS (
    SELECT run, landing_id, landed_at, doc_path, pos,
           meta ->> 'ville' AS ville, meta ->> 'abbr' AS abbr, meta ->> 'pays' AS pays,
           (meta ->> 'lat')::DOUBLE AS latitude, (meta ->> 'lon')::DOUBLE AS longitude,
           make_timestamp((entry ->> 'dt')::BIGINT * 1000000) AS timestamp_utc,
           timestamp_utc::DATE AS date_utc, strftime(timestamp_utc, '%H:%M') AS heure_utc,
           (entry ->> '$.main.aqi')::INT AS aqi,
           (entry ->> '$.components.co')::DOUBLE AS co, (entry ->> '$.components.no')::DOUBLE AS no,
           (entry ->> '$.components.no2')::DOUBLE AS no2, (entry ->> '$.components.o3')::DOUBLE AS o3,
           (entry ->> '$.components.so2')::DOUBLE AS so2, (entry ->> '$.components.pm2_5')::DOUBLE AS pm2_5,
           (entry ->> '$.components.pm10')::DOUBLE AS pm10, (entry ->> '$.components.nh3')::DOUBLE AS nh3,
           length(ville) BETWEEN 1 AND 100 AND length(abbr) BETWEEN 1 AND 5 AND length(pays) BETWEEN 1 AND 5
               AND latitude IS NOT NULL AND longitude IS NOT NULL AND aqi BETWEEN -32768 AND 32767 AS is_loadable
    FROM raw_entries
    WHERE (entry ->> 'dt') IS NOT NULL
),
raw_clean AS (
    SELECT * FROM raw_readings WHERE abbr <> ''
    QUALIFY row_number() OVER (PARTITION BY run, abbr, timestamp_utc ORDER BY doc_path DESC, pos DESC) = 1
),
raw_facts AS (
    SELECT * REPLACE (aqi::SMALLINT AS aqi, first(ville) OVER (PARTITION BY run, abbr ORDER BY timestamp_utc) AS ville)
    FROM raw_clean WHERE is_loadable
    QUALIFY row_number() OVER (PARTITION BY run, abbr, date_utc, heure_utc ORDER BY timestamp_utc) = 1
)
