WITH loaded AS (
    SELECT abbr, ville, instant, aqi, pm2_5, 1 AS turn FROM facts
    UNION ALL
    SELECT abbr, ville, date_trunc('minute', timestamp_utc), aqi, pm2_5, 2
    FROM raw_facts ANTI JOIN facts USING (abbr, date_utc, heure_utc)
    WHERE run = 'snapshot'
)
SELECT abbr, arg_min(ville, turn) AS ville, count(*) AS nb_mesures, min(instant)::DATE AS first_date,
       max(instant) AS latest_at, arg_max(aqi, instant) AS aqi, arg_max_null(pm2_5, instant) AS pm2_5
FROM loaded
GROUP BY abbr
