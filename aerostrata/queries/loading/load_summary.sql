WITH offered AS (FROM valid_rows WHERE delivery = (SELECT max(delivery) FROM clean_rows)),
sizes(table_name, offered, stored, total) AS (
    SELECT 'dim_ville', (SELECT count(DISTINCT abbr) FROM offered), (SELECT count(*) FROM dim_ville), count(*)
    FROM (SELECT abbr FROM offered UNION SELECT abbr FROM dim_ville)
    UNION ALL
    SELECT 'dim_date', (SELECT count(DISTINCT date_utc) FROM offered), (SELECT count(*) FROM dim_date), count(*)
    FROM (SELECT date_utc FROM offered UNION SELECT date_utc FROM dim_date)
    UNION ALL
    SELECT 'dim_heure', (SELECT count(DISTINCT heure_utc) FROM offered), (SELECT count(*) FROM dim_heure), count(*)
    FROM (SELECT heure_utc FROM offered UNION SELECT heure_utc FROM dim_heure)
    UNION ALL
    SELECT 'fait_qualite_air', (SELECT count(*) FROM offered), (SELECT count(*) FROM facts), count(*)
    FROM (SELECT abbr, date_utc, heure_utc FROM offered UNION SELECT abbr, date_utc, heure_utc FROM facts)
)
SELECT table_name, offered, total - stored AS inserted, total FROM sizes
