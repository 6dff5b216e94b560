WITH over_text AS (
    SELECT delivery,
           count(*) FILTER (len([1 FOR field IN [ville, abbr, pays, latitude, longitude, date_utc, heure_utc, aqi]
                                 IF field <> '']) < 8) AS required,
           count(*) FILTER (length(ville) > 100 OR length(abbr) > 5 OR length(pays) > 5) AS too_long
    FROM clean_rows
    GROUP BY delivery
),
over_values AS (
    SELECT delivery, count(*) FILTER (NOT ok) AS invalid,
           count(*) FILTER (ok) - count(DISTINCT (abbr, date_utc, heure_utc)) FILTER (ok) AS duplicate_key,
           count(*) FILTER (ok AND abbr NOT IN (SELECT abbr FROM dim_ville)) AS unknown_city,
           count(*) FILTER (ok AND date_utc NOT IN (SELECT date_utc FROM dim_date)) AS unknown_date,
           count(*) FILTER (ok AND heure_utc NOT IN (SELECT heure_utc FROM dim_heure)) AS unknown_time,
           count(fait_id) FILTER (ok) AS already_stored
    FROM (SELECT *, faults = '' AS ok FROM typed_rows) LEFT JOIN facts USING (abbr, date_utc, heure_utc)
    GROUP BY delivery
)
UNPIVOT (FROM over_text JOIN over_values USING (delivery)) ON COLUMNS(* EXCLUDE (delivery)) INTO NAME rule VALUE violations
