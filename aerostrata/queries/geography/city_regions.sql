WITH RECURSIVE near AS (SELECT abbr, other FROM distances WHERE origin = 'registry' AND km <= 50),
reach(abbr, reached) AS (
    SELECT abbr, abbr FROM villes
    UNION
    SELECT reach.abbr, other FROM reach JOIN near ON near.abbr = reached
)
SELECT abbr, min(reached) AS region, count(*) AS region_size,
       (SELECT count(*) FROM near WHERE near.abbr = reach.abbr) AS links
FROM reach
GROUP BY abbr
