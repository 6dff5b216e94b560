SELECT a.abbr AS abbr_a, b.abbr AS abbr_b, km AS distance_km, count(*) AS shared,
       CASE WHEN min(a.pm2_5) < max(a.pm2_5) AND min(b.pm2_5) < max(b.pm2_5) THEN corr(a.pm2_5, b.pm2_5) END AS correlation
FROM distances
JOIN facts a ON a.abbr = distances.abbr
JOIN facts b ON b.abbr = other AND b.instant = a.instant
WHERE origin = 'warehouse' AND km <= 50 AND a.abbr < b.abbr AND a.pm2_5 >= 0 AND b.pm2_5 >= 0
GROUP BY ALL
