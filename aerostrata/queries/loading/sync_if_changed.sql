WITH texts AS (SELECT delivery, coalesce(COLUMNS(* EXCLUDE (row_no, delivery)), '') FROM clean_rows),
contents AS (
    SELECT delivery, count(*) AS rows_seen, list_sort(list([*COLUMNS(* EXCLUDE (delivery))])) AS content
    FROM texts
    GROUP BY delivery
),
additions AS (
    SELECT delivery, count(*) AS added
    FROM (SELECT min(delivery) AS delivery FROM valid_rows GROUP BY abbr, date_utc, heure_utc)
    GROUP BY delivery
)
SELECT delivery, content IS DISTINCT FROM lag(content) OVER (ORDER BY delivery) AS synced, rows_seen,
       coalesce(added, 0) AS inserted, (sum(coalesce(added, 0)) OVER (ORDER BY delivery))::BIGINT AS facts_after
FROM contents LEFT JOIN additions USING (delivery)
