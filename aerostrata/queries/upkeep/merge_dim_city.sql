WITH unseen AS (
    FROM loadable ANTI JOIN dim_ville USING (abbr)
    QUALIFY row_number() OVER (PARTITION BY abbr ORDER BY timestamp_utc) = 1
)
SELECT ville_id, ville, abbr, pays, latitude, longitude, false AS is_new FROM dim_ville
UNION ALL
SELECT (SELECT coalesce(max(ville_id), 0) FROM dim_ville) + row_number() OVER (ORDER BY abbr),
       ville, abbr, pays, latitude, longitude, true
FROM unseen
