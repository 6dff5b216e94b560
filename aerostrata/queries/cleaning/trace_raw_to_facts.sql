WITH survivors AS (
    SELECT doc_path, 1 AS step FROM raw_readings WHERE run = 'stored'
    UNION ALL SELECT doc_path, 2 FROM raw_readings WHERE run = 'stored' AND abbr <> ''
    UNION ALL SELECT doc_path, 3 FROM raw_clean WHERE run = 'stored'
    UNION ALL SELECT doc_path, 4 FROM raw_clean WHERE run = 'stored' AND is_loadable
    UNION ALL SELECT doc_path, 5 FROM raw_facts WHERE run = 'stored'
),
left_after AS (
    SELECT doc_path, readable, if(readable, coalesce(len(list), 0), 0)::INT AS entries,
           [count(*) FILTER (step = 1), count(*) FILTER (step = 2), count(*) FILTER (step = 3),
            count(*) FILTER (step = 4), count(*) FILTER (step = 5)]::INT[] AS n
    FROM parsed_files LEFT JOIN survivors USING (doc_path)
    WHERE run = 'stored'
    GROUP BY ALL
)
SELECT doc_path, readable, entries, entries - n[1] AS undated, n[1] - n[2] AS no_city, n[2] - n[3] AS superseded,
       n[3] - n[4] AS unloadable, n[4] - n[5] AS collapsed, n[5] AS facts
FROM left_after
