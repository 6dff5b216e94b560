-- DuckDB lowers letter by letter, so Unicode's two special cases, dotted I and final sigma, are spelled out.
WITH named AS (
    SELECT *, lower(regexp_replace(replace(ville, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS name
    FROM clean_rows
    WHERE delivery = (SELECT max(delivery) FROM clean_rows) AND ville <> '' AND ville IN (SELECT nom FROM villes)
)
SELECT name || '_qa.csv' AS export_name, row_number() OVER (PARTITION BY name ORDER BY row_no) AS line,
       nullif(COLUMNS(* EXCLUDE (row_no, delivery, name)), '')
FROM named
