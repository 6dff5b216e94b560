WITH means AS (
    SELECT abbr, date_trunc('month', date_utc)::DATE AS month_start, pays, sum(aqi) / count(*) AS mean_aqi
    FROM facts
    GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY month_start ORDER BY mean_aqi DESC) AS world_rank,
           rank() OVER (PARTITION BY month_start, pays ORDER BY mean_aqi DESC) AS country_rank
    FROM means
)
SELECT ranked.*, earlier.world_rank AS previous_rank
FROM ranked
LEFT JOIN ranked AS earlier ON earlier.abbr = ranked.abbr AND earlier.month_start + INTERVAL 1 MONTH = ranked.month_start
