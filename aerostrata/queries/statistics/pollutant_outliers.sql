WITH centred AS (SELECT *, quantile_disc(value, 0.5) OVER (PARTITION BY abbr, pollutant) AS median FROM clean_values)
SELECT *, quantile_disc(abs(value - median), 0.5) OVER (PARTITION BY abbr, pollutant) AS mad
FROM centred
QUALIFY mad > 0 AND abs(value - median) > 10 * mad
