SELECT ville, abbr, count(*) AS nb_mesures
FROM facts
GROUP BY ALL
