SELECT heure_id, heure_utc, heure, minute, periode_journee, false AS is_new FROM dim_heure
UNION ALL
SELECT (SELECT coalesce(max(heure_id), 0) FROM dim_heure) + row_number() OVER (ORDER BY clock), clock,
       clock[1:2]::SMALLINT, clock[4:5]::SMALLINT, ['nuit', 'matin', 'apres-midi', 'soiree'][clock[1:2]::INT // 6 + 1], true
FROM (SELECT strftime(timestamp_utc, '%H:%M') AS clock FROM archive EXCEPT SELECT heure_utc FROM dim_heure)
