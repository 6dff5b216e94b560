WITH oldest AS (FROM valid_rows WHERE delivery = (SELECT min(delivery) FROM clean_rows)),
newest AS (FROM valid_rows WHERE delivery = (SELECT max(delivery) FROM clean_rows)),
offered AS (SELECT 'loaded' AS stage, * FROM oldest UNION ALL SELECT 'reset', * FROM newest),
stages AS (SELECT unnest(['stored', 'loaded', 'reset']) AS stage),
keeping AS (FROM stages WHERE stage <> 'reset' OR NOT EXISTS (FROM newest)),
held_facts AS (
    FROM (SELECT stage, abbr, date_utc, heure_utc, aqi, NULL AS row_no FROM facts, keeping
          UNION ALL SELECT stage, abbr, date_utc, heure_utc, aqi, row_no FROM offered)
    QUALIFY row_number() OVER (PARTITION BY stage, abbr, date_utc, heure_utc ORDER BY row_no NULLS FIRST) = 1
),
held(stage, table_name, aqi, date_utc) AS (
    SELECT stage, 'dim_ville', NULL, NULL FROM (SELECT stage, abbr FROM dim_ville, keeping UNION SELECT stage, abbr FROM offered)
    UNION ALL
    SELECT stage, 'dim_date', NULL, date_utc
    FROM (SELECT stage, date_utc FROM dim_date, keeping UNION SELECT stage, date_utc FROM offered)
    UNION ALL
    SELECT stage, 'dim_heure', NULL, NULL
    FROM (SELECT stage, heure_utc FROM dim_heure, keeping UNION SELECT stage, heure_utc FROM offered)
    UNION ALL
    SELECT stage, 'fait_qualite_air', aqi, NULL FROM held_facts
    UNION ALL
    SELECT stage, 'vue_qualite_air_complete', aqi, date_utc FROM held_facts
),
names AS (SELECT unnest(['dim_ville', 'dim_date', 'dim_heure', 'fait_qualite_air', 'vue_qualite_air_complete']) AS table_name)
SELECT stage, table_name, count(held.stage) AS row_count, sum(aqi)::BIGINT AS aqi_sum,
       min(date_utc) AS first_date, max(date_utc) AS last_date
FROM (FROM stages, names) LEFT JOIN held USING (stage, table_name)
GROUP BY stage, table_name
