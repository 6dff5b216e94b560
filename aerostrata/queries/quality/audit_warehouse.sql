WITH on_facts AS (
    SELECT count(*) AS checked,
           count(*) - count(DISTINCT fait_id) AS fact_id_unique,
           count(*) - count(DISTINCT (ville_id, date_id, heure_id)) AS fact_key_unique,
           count(*) - (SELECT count(*) FROM facts) AS fact_references,
           count(*) FILTER (aqi IS NULL OR aqi NOT BETWEEN 1 AND 5) AS aqi_range,
           count(*) FILTER (list_min([co, no, no2, o3, so2, pm2_5, pm10, nh3]) < 0) AS negative_pollutant,
           count(*) FILTER (pm2_5 > pm10) AS pm_order
    FROM fait_qualite_air
)
SELECT rule, checked, violations FROM (UNPIVOT on_facts ON COLUMNS(* EXCLUDE (checked)) INTO NAME rule VALUE violations)
UNION ALL
SELECT 'unused_city', count(*), count(*) FILTER (ville_id NOT IN (SELECT ville_id FROM fait_qualite_air)) FROM dim_ville
UNION ALL
SELECT 'unused_date', count(*), count(*) FILTER (date_id NOT IN (SELECT date_id FROM fait_qualite_air)) FROM dim_date
UNION ALL
SELECT 'unused_time', count(*), count(*) FILTER (heure_id NOT IN (SELECT heure_id FROM fait_qualite_air)) FROM dim_heure
