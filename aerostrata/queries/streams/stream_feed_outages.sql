WITH signs AS (SELECT DISTINCT abbr, date_trunc('second', landed_at) AS silent_from FROM archive),
silences AS (
    SELECT *, lead(silent_from) OVER (PARTITION BY abbr ORDER BY silent_from) AS resumed_at, max(silent_from) OVER () AS newest
    FROM signs
)
SELECT abbr, silent_from, resumed_at, date_diff('second', silent_from, coalesce(resumed_at, newest)) AS silent_seconds
FROM silences
WHERE abbr IS NOT NULL AND silent_seconds > 3 * 3600
